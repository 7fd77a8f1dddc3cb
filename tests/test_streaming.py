"""Streaming results equal the batch answers for any split of the queue
into files, any arrival order, a stop and restart, and a replayed batch."""

import datetime as dt
import json
import os
import random
import shutil

import pyarrow.parquet as pq

from alfaflow.plans.layers import Lake
from alfaflow.plans.silver import Silver
from alfaflow.schemas import BATCH_TABLES, QUEUE_MESSAGE
from alfaflow.sources.tables import TableSource

from tests.builders import raw_tables, row
from tests.support import data_dir, diff_rows, duck


def split_queue(source: str, target: str, parts: int, seed: int) -> list[str]:
    """Write the queue as ``parts`` files in a shuffled row order; returns
    the file paths in the order they should arrive."""
    table = pq.read_table(os.path.join(source, "mensagens_evento.parquet"))
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    table = table.take(order)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def stage(paths: list[str], inbox: str, count: int) -> None:
    """Move the first ``count`` prepared files into the watched folder."""
    for path in paths[:count]:
        dest = os.path.join(inbox, os.path.basename(path))
        if not os.path.exists(dest):
            os.link(path, dest)


def batch_answer(spark, source):
    return Silver(TableSource(spark, source))


def _forget_last_commit(checkpoint: str) -> None:
    """Drop the newest commit marker, as after a crash between a batch's
    writes and its commit; the restart runs that batch again."""
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_ingested_rows_equal_the_decoded_queue(spark):
    from alfaflow import jobs
    from alfaflow.plans.silver import with_silver
    from tests.support import duck
    for scale in ("sf0.01", "odd"):
        source = data_dir(scale)
        got = [tuple(r) for r in jobs.event_stream_ingest(spark, source).drop("_consumido_ts").collect()]
        want = duck(source).sql(with_silver(
            "SELECT message_id, tipo_evento, id_municipio, ano, taxa_alfabetizacao, timestamp_evento, _corrupt "
            "FROM payload")).fetchall()
        assert not diff_rows(got, want), scale
        assert all(r["_consumido_ts"] is not None for r in jobs.event_stream_ingest(spark, source).collect())


def message(number: int, municipality: str, year, rate, when: str | None = None):
    """A made-up queue message."""
    fields = {"id_municipio": municipality, "ano": year, "taxa_alfabetizacao": rate, "timestamp_evento": when}
    return (number, dt.datetime(2025, 3, 1, 0, 0, number), json.dumps(fields))


def deliver(spark, inbox: str, rows) -> None:
    """Put messages into the watched folder, one file a call."""
    os.makedirs(inbox, exist_ok=True)
    table = spark.createDataFrame(rows, QUEUE_MESSAGE).toArrow()
    pq.write_table(table, os.path.join(inbox, f"{len(os.listdir(inbox)):03d}.parquet"))


def hybrid_inputs(spark, folder: str):
    """A lake source with municipality 1100015 in 2024, and its lake."""
    os.makedirs(folder)
    raw = raw_tables(spark, indicador_municipio=[row("indicador_municipio", ano=2024, id_municipio="1100015", serie="2",
                                                     rede="3", taxa_alfabetizacao=50.0)])
    for name in BATCH_TABLES:
        getattr(raw, name).write.parquet(f"{folder}/{name}.parquet")
    return Lake(os.path.join(folder, "lake"))
