"""Code-to-label decoding through a scoped dictionary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from alfaflow.operators.joins import fits_broadcast


def decode_codes(df: DataFrame, dictionary: DataFrame, scope: str,
                 columns: Sequence[str], broadcast: bool | None = None) -> DataFrame:
    """Replace each code column with its label from the dictionary.

    A dictionary row applies when ``id_tabela`` is ``scope``, ``nome_coluna``
    names the column and ``chave`` equals the code exactly.  Unknown codes are
    kept as text and NULL stays NULL.  Every matching row is joined, so a key
    listed twice repeats the row, as an SQL left join would.  Each slice is
    broadcast after a bounded size check (or the caller's ``broadcast``
    decision), so the fact table is never shuffled.
    """
    entries = dictionary.select("id_tabela", "nome_coluna", "chave", "valor")
    small = fits_broadcast(dictionary) if broadcast is None else broadcast
    for column in columns:
        key, label = f"__chave_{column}", f"__valor_{column}"
        slice_ = (entries.where((F.col("id_tabela") == scope) & (F.col("nome_coluna") == column))
                  .select(F.col("chave").alias(key), F.col("valor").alias(label)))
        if small:
            slice_ = F.broadcast(slice_)
        code = df[column].cast("string")
        df = (df.join(slice_, code == slice_[key], "left")
                .withColumn(column, F.coalesce(F.col(label), code))
                .drop(key, label))
    return df
