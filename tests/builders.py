"""Small hand-built raw tables for behaviour tests.  All rows are made up
for the tests."""

from __future__ import annotations

from types import SimpleNamespace

from alfaflow.schemas import QUEUE_MESSAGE, RAW_SCHEMAS, TARGET_COLUMNS

DICTIONARY_ROWS = [
    ("municipio", "serie", "2", "(1)", "2º ano"),
    ("municipio", "rede", "3", "(1)", "Municipal"),
    ("municipio", "rede", "5", "(1)", "Pública (Estadual e Municipal)"),
    ("uf", "serie", "2", "(1)", "2º ano"),
    ("uf", "rede", "3", "(1)", "Municipal"),
    ("uf", "rede", "5", "(1)", "Pública (Estadual e Municipal)"),
    ("alunos", "serie", "2", "(1)", "2º ano"),
    ("alunos", "rede", "3", "(1)", "Municipal"),
    ("alunos", "presenca", "0", "(1)", "Ausente"),
    ("alunos", "presenca", "1", "(1)", "Presente"),
    ("alunos", "alfabetizado", "0", "(1)", "Não"),
    ("alunos", "alfabetizado", "1", "(1)", "Sim"),
]


def row(table: str, **values):
    """A raw row with every declared column, NULL unless given."""
    return tuple(values.get(f.name) for f in RAW_SCHEMAS[table].fields)


def targets(values: dict[int, float | None]) -> dict:
    """Target columns from {year: value}."""
    return {c: values.get(int(c[-4:])) for c in TARGET_COLUMNS}


def raw_tables(spark, queue=None, **tables):
    """Namespace of the raw tables: given row lists, else empty tables
    (and a small default dictionary)."""
    frames = {}
    for name, schema in RAW_SCHEMAS.items():
        rows = tables.get(name)
        if rows is None and name == "dicionario":
            rows = DICTIONARY_ROWS
        frames[name] = spark.createDataFrame(rows or [], schema)
    frames["mensagens_evento"] = spark.createDataFrame(queue or [], QUEUE_MESSAGE)
    return SimpleNamespace(**frames)
