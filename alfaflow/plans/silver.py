"""Silver layer: cleaned, decoded and integrated tables.

Each builder takes raw DataFrames and returns a lazy DataFrame; nothing is
collected.  Dimensions and dictionary slices join by broadcast after a
bounded size check, so the large tables are never shuffled for them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from alfaflow.functions.events import decode_messages, typed_event_columns
from alfaflow.functions.text import clean_code, unicode_trim
from alfaflow.operators.decode import decode_codes
from alfaflow.operators.joins import broadcast_if_small, fits_broadcast, merge_update
from alfaflow.operators.ranking import latest_per_key
from alfaflow.operators.reshape import require_not_null, unpivot_years
from alfaflow.schemas import INTEGRATED_COLUMNS, TARGET_COLUMNS


def dim_municipio(diretorio_municipio: DataFrame) -> DataFrame:
    """Municipality dimension: ids kept as text, names, state codes and
    regions trimmed of Unicode whitespace, state codes upper-cased, distinct
    rows.  An id with differing cleaned values keeps one row per variant."""
    return (diretorio_municipio.where(F.col("id_municipio").isNotNull())
            .select(F.col("id_municipio").cast("string").alias("id_municipio"),
                    unicode_trim("nome").alias("nome_municipio"),
                    clean_code("sigla_uf").alias("sigla_uf"),
                    unicode_trim("nome_regiao").alias("nome_regiao"))
            .distinct())


def dim_uf(diretorio_uf: DataFrame) -> DataFrame:
    """State dimension with cleaned code, name and region, distinct rows."""
    return (diretorio_uf.where(F.col("sigla").isNotNull())
            .select(clean_code("sigla").alias("sigla_uf"),
                    unicode_trim("nome").alias("nome_uf"),
                    unicode_trim("regiao").alias("nome_regiao"))
            .distinct())


def indicador_municipio(raw: DataFrame, dicionario: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Municipal indicator rows with id and rate present (tested on the raw
    values, so unparseable rates survive as NULL), grade and network decoded
    in scope ``municipio`` and measures typed."""
    kept = require_not_null(raw, ["id_municipio", "taxa_alfabetizacao"])
    typed = kept.select(
        F.col("ano").try_cast("bigint").alias("ano"),
        F.col("id_municipio").cast("string").alias("id_municipio"),
        F.col("serie").cast("string").alias("serie"),
        F.col("rede").cast("string").alias("rede"),
        F.col("taxa_alfabetizacao").try_cast("double").alias("taxa_alfabetizacao"),
        F.col("media_portugues").try_cast("double").alias("media_portugues"),
    )
    return decode_codes(typed, dicionario, "municipio", ["serie", "rede"], broadcast)


def indicador_uf(raw: DataFrame, dicionario: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """State indicator rows with code and rate present, code normalised,
    grade and network decoded in scope ``uf`` and measures typed."""
    kept = require_not_null(raw, ["sigla_uf", "taxa_alfabetizacao"])
    typed = kept.select(
        F.col("ano").try_cast("bigint").alias("ano"),
        clean_code("sigla_uf").alias("sigla_uf"),
        F.col("serie").cast("string").alias("serie"),
        F.col("rede").cast("string").alias("rede"),
        F.col("taxa_alfabetizacao").try_cast("double").alias("taxa_alfabetizacao"),
        F.col("media_portugues").try_cast("double").alias("media_portugues"),
    )
    return decode_codes(typed, dicionario, "uf", ["serie", "rede"], broadcast)


def _targets_long(raw: DataFrame, keys: list) -> DataFrame:
    ids = [F.col("ano").try_cast("bigint").alias("ano_base"), *keys,
           F.col("rede").cast("string").alias("rede"),
           F.col("taxa_alfabetizacao").try_cast("double").alias("taxa_alfabetizacao_base")]
    return unpivot_years(raw, ids, list(TARGET_COLUMNS))


def metas_municipio(raw: DataFrame) -> DataFrame:
    """Municipal targets, one row per non-NULL target year (2024-2030)."""
    kept = raw.where(F.col("id_municipio").isNotNull())
    return _targets_long(kept, [F.col("id_municipio").cast("string").alias("id_municipio")])


def metas_uf(raw: DataFrame) -> DataFrame:
    """State targets, one row per non-NULL target year, code normalised."""
    kept = raw.where(F.col("sigla_uf").isNotNull())
    return _targets_long(kept, [clean_code("sigla_uf").alias("sigla_uf")])


def metas_brasil(raw: DataFrame) -> DataFrame:
    """National targets, one row per non-NULL target year; no key filter."""
    return _targets_long(raw, [])


def alunos(raw: DataFrame, dicionario: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Student microdata with a student id, four codes decoded in scope
    ``alunos``; absent and unscored students are kept.  Only map-side
    broadcast joins: the microdata is never shuffled here."""
    kept = raw.where(F.col("id_aluno").isNotNull())
    typed = kept.select(
        F.col("ano").try_cast("bigint").alias("ano"),
        F.col("id_municipio").cast("string").alias("id_municipio"),
        F.col("id_escola").cast("string").alias("id_escola"),
        F.col("id_aluno").cast("string").alias("id_aluno"),
        F.col("serie").cast("string").alias("serie"),
        F.col("rede").cast("string").alias("rede"),
        F.col("presenca").cast("string").alias("presenca"),
        F.col("alfabetizado").cast("string").alias("alfabetizado"),
        F.col("proficiencia").try_cast("double").alias("proficiencia"),
        F.col("peso_aluno").try_cast("double").alias("peso_aluno"),
    )
    return decode_codes(typed, dicionario, "alunos", ["serie", "rede", "presenca", "alfabetizado"], broadcast)


def typed_events(decoded: DataFrame) -> DataFrame:
    """Typed events (id, year, rate, time) from decoded payload text fields;
    rows without a municipality id are dropped."""
    cols = typed_event_columns()
    return (decoded.select(*[c.alias(n) for n, c in cols.items()])
            .where(F.col("id_municipio").isNotNull()))


def eventos_indicador(mensagens: DataFrame) -> DataFrame:
    """Newest event per (id_municipio, ano) from raw queue messages.

    The greatest ``timestamp_evento`` wins and a NULL time loses to any
    other; identical redeliveries cannot change a maximum.  Grouped with
    pre-aggregation, so a municipality with a tenth of all events costs one
    row per task in the shuffle.
    """
    return latest_events(typed_events(decode_messages(mensagens)))


def latest_events(events: DataFrame) -> DataFrame:
    """Newest typed event per (id_municipio, ano)."""
    return latest_per_key(events, ["id_municipio", "ano"], "timestamp_evento",
                          keep=["taxa_alfabetizacao_evento", "timestamp_evento"])


def indicador_integrado(ind: DataFrame, dim: DataFrame, metas: DataFrame,
                        broadcast: bool | None = None) -> DataFrame:
    """Indicator rows with territory and the target of the same year and
    network (network compared case-insensitively, spaces kept).

    Matches multiply, as the source joins do: an id with two dimension rows,
    or targets from two vintages, repeats the row.  Event columns are NULL
    until the event merge.
    """
    m = dim.select(F.col("id_municipio").alias("__m_id"), "nome_municipio", "sigla_uf", "nome_regiao")
    t = metas.select(F.col("id_municipio").alias("__t_id"), F.col("ano_meta").alias("__t_ano"),
                     F.lower(F.col("rede")).alias("__t_rede"), F.col("meta_taxa").alias("meta_taxa_ano"))
    if broadcast is None:
        m, t = broadcast_if_small(m), broadcast_if_small(t)
    elif broadcast:
        m, t = F.broadcast(m), F.broadcast(t)
    joined = (ind.join(m, ind["id_municipio"] == m["__m_id"], "left")
                 .join(t, (ind["id_municipio"] == t["__t_id"]) & (ind["ano"] == t["__t_ano"])
                       & (F.lower(ind["rede"]) == t["__t_rede"]), "left"))
    return joined.select(
        ind["ano"], ind["id_municipio"], "nome_municipio", "sigla_uf", "nome_regiao",
        ind["serie"], ind["rede"], ind["taxa_alfabetizacao"], ind["media_portugues"],
        "meta_taxa_ano",
        F.lit(None).cast("double").alias("taxa_evento_recente"),
        F.lit(None).cast("timestamp").alias("timestamp_evento_recente"),
    )


def merge_eventos(integrado: DataFrame, eventos: DataFrame) -> DataFrame:
    """Fold the newest event of each municipality-year into the integrated
    table: matched rows take the event's rate and time (even a NULL rate),
    nothing else changes and unmatched events are not inserted."""
    merged = merge_update(integrado, eventos, ["id_municipio", "ano"],
                          {"taxa_evento_recente": "taxa_alfabetizacao_evento",
                           "timestamp_evento_recente": "timestamp_evento"})
    return merged.select(*INTEGRATED_COLUMNS)





class Silver:
    """Lazily built silver tables over a raw-table source.

    ``raw`` is any object whose attributes are the raw tables (for example a
    ``TableSource``); ``events`` optionally overrides the queue messages.
    """

    def __init__(self, raw, events: DataFrame | None = None):
        self.raw = raw
        self._events = events

    @cached_property
    def dicionario(self) -> DataFrame:
        return self.raw.dicionario

    @cached_property
    def dictionary_fit(self) -> bool:
        """The code dictionary is within the broadcast limit."""
        return fits_broadcast(self.dicionario)

    @cached_property
    def dim_municipio(self) -> DataFrame:
        return dim_municipio(self.raw.diretorio_municipio)

    @cached_property
    def dim_uf(self) -> DataFrame:
        return dim_uf(self.raw.diretorio_uf)

    @cached_property
    def indicador_municipio(self) -> DataFrame:
        return indicador_municipio(self.raw.indicador_municipio, self.dicionario, self.dictionary_fit)

    @cached_property
    def indicador_uf(self) -> DataFrame:
        return indicador_uf(self.raw.indicador_uf, self.dicionario, self.dictionary_fit)

    @cached_property
    def metas_municipio(self) -> DataFrame:
        return metas_municipio(self.raw.meta_municipio)

    @cached_property
    def metas_uf(self) -> DataFrame:
        return metas_uf(self.raw.meta_uf)

    @cached_property
    def metas_brasil(self) -> DataFrame:
        return metas_brasil(self.raw.meta_brasil)

    @cached_property
    def alunos(self) -> DataFrame:
        return alunos(self.raw.alunos, self.dicionario, self.dictionary_fit)

    @cached_property
    def mensagens(self) -> DataFrame:
        if self._events is not None:
            return self._events
        return self.raw.mensagens_evento

    @cached_property
    def eventos_indicador(self) -> DataFrame:
        return eventos_indicador(self.mensagens)

    @cached_property
    def indicador_integrado(self) -> DataFrame:
        return indicador_integrado(self.indicador_municipio, self.dim_municipio, self.metas_municipio)

    @cached_property
    def merge_eventos(self) -> DataFrame:
        return merge_eventos(self.indicador_integrado, self.eventos_indicador)


# ----------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) stating what each silver table holds.  The
# raw tables are views under their own names; tests compare the DataFrame
# builders above with these statements.

def _utrim(expr: str) -> str:
    """Unicode-whitespace trim as a DuckDB expression."""
    ws = r"[\t\n\x0B\f\r \x85\pZ]"
    return f"regexp_replace({expr}, '^{ws}+|{ws}+$', '', 'g')"


def _decode(alias: str, scope: str, column: str, code: str) -> str:
    return (f"LEFT JOIN dicionario {alias} ON {alias}.id_tabela = '{scope}' "
            f"AND {alias}.nome_coluna = '{column}' AND {alias}.chave = {code}")


def _targets_sql(table: str, key_select: str, where: str) -> str:
    parts = []
    for year in range(2024, 2031):
        parts.append(
            f"SELECT TRY_CAST(ano AS BIGINT) AS ano_base, {key_select}CAST(rede AS VARCHAR) AS rede, "
            f"TRY_CAST(taxa_alfabetizacao AS DOUBLE) AS taxa_alfabetizacao_base, "
            f"CAST({year} AS BIGINT) AS ano_meta, CAST(meta_alfabetizacao_{year} AS DOUBLE) AS meta_taxa "
            f"FROM {table} WHERE {where}meta_alfabetizacao_{year} IS NOT NULL")
    return "\nUNION ALL\n".join(parts)


_ISO_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"
_NUM_RE = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"

# Decoded queue payloads: text fields, or _corrupt for a non-object payload.
PAYLOAD_SQL = """
SELECT message_id, publish_time, data,
  CASE WHEN ok THEN json_extract_string(data, '$.tipo_evento') END AS tipo_evento,
  CASE WHEN ok THEN json_extract_string(data, '$.id_municipio') END AS id_municipio,
  CASE WHEN ok THEN json_extract_string(data, '$.ano') END AS ano,
  CASE WHEN ok THEN json_extract_string(data, '$.taxa_alfabetizacao') END AS taxa_alfabetizacao,
  CASE WHEN ok THEN json_extract_string(data, '$.timestamp_evento') END AS timestamp_evento,
  CASE WHEN ok THEN NULL ELSE data END AS _corrupt
FROM (SELECT *, COALESCE(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END, false) AS ok
      FROM mensagens_evento)
"""

TYPED_EVENT_SQL = f"""
SELECT message_id, publish_time, data, id_municipio,
  CASE WHEN regexp_matches(ano, '^-?\\d+$') THEN TRY_CAST(ano AS BIGINT) END AS ano,
  CASE WHEN regexp_matches(taxa_alfabetizacao, '{_NUM_RE}')
       THEN TRY_CAST(taxa_alfabetizacao AS DOUBLE) END AS taxa_alfabetizacao_evento,
  CASE WHEN regexp_matches(timestamp_evento, '{_ISO_RE}')
       THEN TRY_CAST(replace(replace(timestamp_evento, 'T', ' '), 'Z', '') AS TIMESTAMP) END
       AS timestamp_evento,
  _corrupt
FROM payload
"""

SILVER_CTES = f"""
payload AS ({PAYLOAD_SQL}),
typed_event AS ({TYPED_EVENT_SQL}),
s_dim_municipio AS (
  SELECT DISTINCT CAST(id_municipio AS VARCHAR) AS id_municipio, {_utrim('nome')} AS nome_municipio,
    upper({_utrim('sigla_uf')}) AS sigla_uf, {_utrim('nome_regiao')} AS nome_regiao
  FROM diretorio_municipio WHERE id_municipio IS NOT NULL),
s_dim_uf AS (
  SELECT DISTINCT upper({_utrim('sigla')}) AS sigla_uf, {_utrim('nome')} AS nome_uf,
    {_utrim('regiao')} AS nome_regiao
  FROM diretorio_uf WHERE sigla IS NOT NULL),
s_indicador_municipio AS (
  SELECT TRY_CAST(d.ano AS BIGINT) AS ano, CAST(d.id_municipio AS VARCHAR) AS id_municipio,
    COALESCE(ds.valor, CAST(d.serie AS VARCHAR)) AS serie, COALESCE(dr.valor, CAST(d.rede AS VARCHAR)) AS rede,
    TRY_CAST(d.taxa_alfabetizacao AS DOUBLE) AS taxa_alfabetizacao,
    TRY_CAST(d.media_portugues AS DOUBLE) AS media_portugues
  FROM indicador_municipio d
  {_decode('ds', 'municipio', 'serie', 'CAST(d.serie AS VARCHAR)')}
  {_decode('dr', 'municipio', 'rede', 'CAST(d.rede AS VARCHAR)')}
  WHERE d.id_municipio IS NOT NULL AND d.taxa_alfabetizacao IS NOT NULL),
s_indicador_uf AS (
  SELECT TRY_CAST(d.ano AS BIGINT) AS ano, upper({_utrim('d.sigla_uf')}) AS sigla_uf,
    COALESCE(ds.valor, CAST(d.serie AS VARCHAR)) AS serie, COALESCE(dr.valor, CAST(d.rede AS VARCHAR)) AS rede,
    TRY_CAST(d.taxa_alfabetizacao AS DOUBLE) AS taxa_alfabetizacao,
    TRY_CAST(d.media_portugues AS DOUBLE) AS media_portugues
  FROM indicador_uf d
  {_decode('ds', 'uf', 'serie', 'CAST(d.serie AS VARCHAR)')}
  {_decode('dr', 'uf', 'rede', 'CAST(d.rede AS VARCHAR)')}
  WHERE d.sigla_uf IS NOT NULL AND d.taxa_alfabetizacao IS NOT NULL),
s_metas_municipio AS (
  {_targets_sql('meta_municipio', 'CAST(id_municipio AS VARCHAR) AS id_municipio, ', 'id_municipio IS NOT NULL AND ')}),
s_metas_uf AS (
  {_targets_sql('meta_uf', 'upper(' + _utrim('sigla_uf') + ') AS sigla_uf, ', 'sigla_uf IS NOT NULL AND ')}),
s_metas_brasil AS (
  {_targets_sql('meta_brasil', '', '')}),
s_alunos AS (
  SELECT TRY_CAST(d.ano AS BIGINT) AS ano, CAST(d.id_municipio AS VARCHAR) AS id_municipio,
    CAST(d.id_escola AS VARCHAR) AS id_escola, CAST(d.id_aluno AS VARCHAR) AS id_aluno,
    COALESCE(ds.valor, CAST(d.serie AS VARCHAR)) AS serie, COALESCE(dr.valor, CAST(d.rede AS VARCHAR)) AS rede,
    COALESCE(dp.valor, CAST(d.presenca AS VARCHAR)) AS presenca,
    COALESCE(da.valor, CAST(d.alfabetizado AS VARCHAR)) AS alfabetizado,
    TRY_CAST(d.proficiencia AS DOUBLE) AS proficiencia, TRY_CAST(d.peso_aluno AS DOUBLE) AS peso_aluno
  FROM alunos d
  {_decode('ds', 'alunos', 'serie', 'CAST(d.serie AS VARCHAR)')}
  {_decode('dr', 'alunos', 'rede', 'CAST(d.rede AS VARCHAR)')}
  {_decode('dp', 'alunos', 'presenca', 'CAST(d.presenca AS VARCHAR)')}
  {_decode('da', 'alunos', 'alfabetizado', 'CAST(d.alfabetizado AS VARCHAR)')}
  WHERE d.id_aluno IS NOT NULL),
s_eventos_indicador AS (
  SELECT id_municipio, ano, taxa_alfabetizacao_evento, timestamp_evento FROM typed_event
  WHERE id_municipio IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_municipio, ano
    ORDER BY timestamp_evento DESC NULLS LAST, taxa_alfabetizacao_evento DESC NULLS LAST) = 1),
s_indicador_integrado AS (
  SELECT i.ano, i.id_municipio, m.nome_municipio, m.sigla_uf, m.nome_regiao, i.serie, i.rede,
    i.taxa_alfabetizacao, i.media_portugues, t.meta_taxa AS meta_taxa_ano,
    CAST(NULL AS DOUBLE) AS taxa_evento_recente, CAST(NULL AS TIMESTAMP) AS timestamp_evento_recente
  FROM s_indicador_municipio i
  LEFT JOIN s_dim_municipio m ON i.id_municipio = m.id_municipio
  LEFT JOIN s_metas_municipio t ON i.id_municipio = t.id_municipio AND i.ano = t.ano_meta
    AND lower(i.rede) = lower(t.rede)),
s_merge_eventos AS (
  SELECT g.ano, g.id_municipio, g.nome_municipio, g.sigla_uf, g.nome_regiao, g.serie, g.rede,
    g.taxa_alfabetizacao, g.media_portugues, g.meta_taxa_ano,
    CASE WHEN e.id_municipio IS NOT NULL THEN e.taxa_alfabetizacao_evento ELSE g.taxa_evento_recente END
      AS taxa_evento_recente,
    CASE WHEN e.id_municipio IS NOT NULL THEN e.timestamp_evento ELSE g.timestamp_evento_recente END
      AS timestamp_evento_recente
  FROM s_indicador_integrado g
  LEFT JOIN s_eventos_indicador e ON g.id_municipio = e.id_municipio AND g.ano = e.ano)
"""


def nan_test(sql: str) -> str:
    """Rewrite every ``isnan(x)`` as a text test of ``x``.

    DuckDB can fold ``isnan`` to false from Parquet column statistics even
    when the column holds NaN; comparing the value's text form is immune.
    """
    out, i = [], 0
    while True:
        j = sql.find("isnan(", i)
        if j < 0:
            out.append(sql[i:])
            return "".join(out)
        out.append(sql[i:j])
        depth, k = 1, j + len("isnan(")
        while depth:
            depth += {"(": 1, ")": -1}.get(sql[k], 0)
            k += 1
        inner = nan_test(sql[j + len("isnan("):k - 1])
        out.append(f"(CAST(({inner}) AS VARCHAR) IN ('nan', '-nan'))")
        i = k


def with_silver(select: str, extra_ctes: str = "") -> str:
    """A statement over the silver CTEs plus optional extra CTEs."""
    more = f",\n{extra_ctes}" if extra_ctes else ""
    return nan_test(f"WITH {SILVER_CTES}{more}\n{select}")


DIM_MUNICIPIO_SQL = with_silver("SELECT * FROM s_dim_municipio")
DIM_UF_SQL = with_silver("SELECT * FROM s_dim_uf")
INDICADOR_MUNICIPIO_SQL = with_silver("SELECT * FROM s_indicador_municipio")
INDICADOR_UF_SQL = with_silver("SELECT * FROM s_indicador_uf")
METAS_MUNICIPIO_SQL = with_silver("SELECT * FROM s_metas_municipio")
METAS_UF_SQL = with_silver("SELECT * FROM s_metas_uf")
METAS_BRASIL_SQL = with_silver("SELECT * FROM s_metas_brasil")
ALUNOS_SQL = with_silver("SELECT * FROM s_alunos")
EVENTOS_INDICADOR_SQL = with_silver("SELECT * FROM s_eventos_indicador")
INDICADOR_INTEGRADO_SQL = with_silver("SELECT * FROM s_indicador_integrado")
MERGE_EVENTOS_SQL = with_silver("SELECT * FROM s_merge_eventos")
