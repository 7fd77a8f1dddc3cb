"""Helpers for comparing Spark results with DuckDB expected-result statements."""

from __future__ import annotations

import datetime as dt
import math
import os

RAW_TABLES = (
    "alunos", "dicionario", "diretorio_municipio", "diretorio_uf", "indicador_municipio",
    "indicador_uf", "meta_municipio", "meta_uf", "meta_brasil", "mensagens_evento",
    "log_execucoes", "log_qualidade",
)


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001`` ...) below ``TEST_DATA_DIR``, or of
    the odd-rows copy (``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(source_dir: str):
    """DuckDB connection with each raw table registered as a view."""
    import duckdb
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if v is None:
        return ("0",)
    return ("v", v)


def _key(row):
    return tuple((n[0], repr(n[1:])) for n in row)


def _close(a, b, tol):
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if x == y:
            return True
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q, tol) for p, q in zip(a[1], b[1]))
    return a == b


def diff_rows(actual, expected, ordered: bool = False, tol: float = 1e-9, limit: int = 5):
    """Return a description of the first differences, or '' when equal."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if len(a) != len(e):
        return f"row count {len(a)} != {len(e)}"
    if not ordered:
        a.sort(key=_key)
        e.sort(key=_key)
    bad = []
    for i, (x, y) in enumerate(zip(a, e)):
        if len(x) != len(y) or not all(_close(p, q, tol) for p, q in zip(x, y)):
            bad.append(f"row {i}: {x} != {y}")
            if len(bad) >= limit:
                break
    return "\n".join(bad)
