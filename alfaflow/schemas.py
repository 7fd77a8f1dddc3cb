"""Declared schemas of the raw inputs, the event path and the audit logs."""

from pyspark.sql import types as T

TARGET_YEARS = tuple(range(2024, 2031))
TARGET_COLUMNS = tuple(f"meta_alfabetizacao_{y}" for y in TARGET_YEARS)
LEVEL_COLUMNS = tuple(f"proporcao_aluno_nivel_{i}" for i in range(9))

# The nine batch tables of the raw layer, in load order.
BATCH_TABLES = (
    "diretorio_municipio",
    "diretorio_uf",
    "dicionario",
    "indicador_municipio",
    "indicador_uf",
    "meta_municipio",
    "meta_uf",
    "meta_brasil",
    "alunos",
)
EVENT_QUEUE = "mensagens_evento"

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


QUEUE_MESSAGE = _struct(("message_id", L), ("publish_time", TS), ("data", S))

# Text fields of a decoded payload, as they land in the bronze event table.
PAYLOAD_FIELDS = ("tipo_evento", "id_municipio", "ano", "taxa_alfabetizacao", "timestamp_evento")
PAYLOAD = _struct(*[(f, S) for f in PAYLOAD_FIELDS], ("_corrupt", S))

BRONZE_EVENT = _struct(("message_id", L), *[(f, S) for f in PAYLOAD_FIELDS],
                       ("_corrupt", S), ("_consumido_ts", TS))

QUALITY_LOG = _struct(("data_execucao", TS), ("regra", S), ("tabela", S), ("status", S),
                      ("registros_afetados", L), ("detalhe", S))

RUN_LOG = _struct(("id_execucao", S), ("etapa", S), ("status", S),
                  ("duracao_segundos", D), ("inicio", TS))

INTEGRATED_COLUMNS = (
    "ano", "id_municipio", "nome_municipio", "sigla_uf", "nome_regiao", "serie", "rede",
    "taxa_alfabetizacao", "media_portugues", "meta_taxa_ano",
    "taxa_evento_recente", "timestamp_evento_recente",
)


def _targets() -> list[tuple[str, T.DataType]]:
    return [(c, D) for c in TARGET_COLUMNS]


def _levels() -> list[tuple[str, T.DataType]]:
    return [(c, D) for c in LEVEL_COLUMNS]


# Declared schemas of the nine raw batch tables; every column is nullable.
RAW_SCHEMAS = {
    "diretorio_municipio": _struct(("id_municipio", S), ("nome", S), ("sigla_uf", S), ("nome_regiao", S)),
    "diretorio_uf": _struct(("sigla", S), ("nome", S), ("regiao", S)),
    "dicionario": _struct(("id_tabela", S), ("nome_coluna", S), ("chave", S), ("cobertura_temporal", S),
                          ("valor", S)),
    "indicador_municipio": _struct(("ano", L), ("id_municipio", S), ("serie", S), ("rede", S),
                                   ("taxa_alfabetizacao", D), ("media_portugues", D), *_levels()),
    "indicador_uf": _struct(("ano", L), ("sigla_uf", S), ("serie", S), ("rede", S),
                            ("taxa_alfabetizacao", D), ("media_portugues", D), *_levels()),
    "meta_municipio": _struct(("ano", L), ("id_municipio", S), ("rede", S), ("taxa_alfabetizacao", D),
                              *_targets(), ("nivel_alfabetizacao", L), ("percentual_participacao", D)),
    "meta_uf": _struct(("ano", L), ("sigla_uf", S), ("rede", S), ("taxa_alfabetizacao", D), *_targets(),
                       ("percentual_participacao", D)),
    "meta_brasil": _struct(("ano", L), ("rede", S), ("taxa_alfabetizacao", D), *_targets(),
                           ("percentual_participacao", D)),
    "alunos": _struct(("ano", L), ("id_municipio", S), ("id_escola", S), ("id_aluno", S), ("caderno", S),
                      ("serie", S), ("rede", S), ("presenca", S), ("preenchimento_caderno", S),
                      ("alfabetizado", S), ("proficiencia", D), ("peso_aluno", D)),
}
