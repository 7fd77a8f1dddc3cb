"""Analyses over the silver and gold tables: orphan keys, undecoded codes,
label mismatches, revisions, shares, trends and event lateness.

Large inputs (students, indicator rows, events) are reduced by a grouped
pre-aggregation before they meet a dimension or another table, so the join
and the shuffle carry one row per key and task instead of one per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from alfaflow.functions.events import decode_messages
from alfaflow.functions.numeric import rate_share, safe_ge
from alfaflow.functions.parse import event_time, numeric_text, whole_number
from alfaflow.operators.aggregates import finish_weighted_share, weighted_share_parts
from alfaflow.operators.joins import orphans
from alfaflow.operators.ranking import top_k
from alfaflow.operators.series import equal_series
from alfaflow.plans.gold import with_gold
from alfaflow.plans.silver import with_silver

CODE_SCOPES = (
    ("indicador_municipio", "municipio", ("serie", "rede")),
    ("indicador_uf", "uf", ("serie", "rede")),
    ("alunos", "alunos", ("serie", "rede", "presenca", "alfabetizado")),
)
PRIVATE_NETWORK = "4"
MUNICIPAL_NETWORK = "3"
PROJECTION_YEAR = 2030
# Width of the message-id ranges that bound one sort task in the lateness
# report; a key's events are scanned range by range.
MESSAGE_RANGE = 1 << 20


# ---------------------------------------------------------------- keys

def duplicate_student_keys(students: DataFrame) -> DataFrame:
    """(ano, id_aluno) keys in more than one row, with copies and distinct
    versions.

    Two grouped steps, both with map-side partial aggregation: identical
    copies collapse on each task first, then versions are counted per key.
    A key whose copies make up a large share of all rows therefore never
    lands whole on one task.  A 128-bit hash stands for the whole row, so that a
    task holds a few numbers for each student and not ten columns.  The hash
    skips nulls, so where they are goes into it too.
    """
    row = [*students.columns, *[F.col(c).isNull() for c in students.columns]]
    versions = students.groupBy("ano", "id_aluno", F.xxhash64(*row).alias("__x"),
                                F.xxhash64(F.lit("second"), *row).alias("__y")).agg(F.count(F.lit(1)).alias("__n"))
    per_key = versions.groupBy("ano", "id_aluno").agg(
        F.sum("__n").cast("bigint").alias("copias"),
        F.count(F.lit(1)).cast("bigint").alias("versoes"))
    return per_key.where(F.col("copias") > 1)


def orphan_indicator_municipalities(ind: DataFrame, dim: DataFrame) -> DataFrame:
    """Indicator municipality ids missing from the dimension, with rows and
    distinct years."""
    per_year = ind.groupBy("id_municipio", "ano").agg(F.count(F.lit(1)).alias("__n"))
    missing = orphans(per_year, dim, "id_municipio")
    return missing.groupBy("id_municipio").agg(F.sum("__n").cast("bigint").alias("linhas"),
                                               F.count("ano").cast("bigint").alias("anos"))


def orphan_student_municipalities(students: DataFrame, dim: DataFrame) -> DataFrame:
    """Student municipality ids (NULL included) missing from the dimension,
    with student rows and distinct schools."""
    per_school = students.groupBy("id_municipio", "id_escola").agg(F.count(F.lit(1)).alias("__n"))
    missing = orphans(per_school, dim, "id_municipio")
    return missing.groupBy("id_municipio").agg(F.sum("__n").cast("bigint").alias("alunos"),
                                               F.count("id_escola").cast("bigint").alias("escolas"))


def orphan_event_municipalities(events: DataFrame, dim: DataFrame) -> DataFrame:
    """Newest-event municipality ids missing from the dimension."""
    missing = orphans(events.select("id_municipio"), dim, "id_municipio")
    return missing.groupBy("id_municipio").agg(F.count(F.lit(1)).cast("bigint").alias("chaves"))


def undecoded_codes(raw_tables: dict[str, DataFrame], dictionary: DataFrame) -> DataFrame:
    """Non-NULL codes the dictionary does not label, with their row counts.

    Each table is scanned once: its code columns are unfolded into
    (column, code) pairs and counted with pre-aggregation before meeting the
    dictionary.
    """
    frames = []
    for table, scope, columns in CODE_SCOPES:
        raw = raw_tables[table]
        pairs = F.array(*[F.struct(F.lit(c).alias("nome_coluna"), F.col(c).cast("string").alias("chave"))
                          for c in columns])
        counted = (raw.select(F.inline(pairs)).where(F.col("chave").isNotNull())
                   .groupBy("nome_coluna", "chave").agg(F.count(F.lit(1)).alias("linhas"))
                   .select(F.lit(scope).alias("id_tabela"), "nome_coluna", "chave",
                           F.col("linhas").cast("bigint")))
        frames.append(counted)
    codes = frames[0]
    for f in frames[1:]:
        codes = codes.unionByName(f)
    known = dictionary.select("id_tabela", "nome_coluna", "chave")
    return codes.join(known, ["id_tabela", "nome_coluna", "chave"], "left_anti")


def dimension_name_conflicts(dim: DataFrame) -> DataFrame:
    """Ids with more than one cleaned directory row, with their names.

    The name list of an id holds its distinct variants only, which the
    directory keeps to a handful per municipality.
    """
    grouped = dim.groupBy("id_municipio").agg(
        F.count(F.lit(1)).cast("bigint").alias("variantes"),
        F.array_sort(F.collect_set("nome_municipio")).alias("nomes"))
    return grouped.where(F.col("variantes") > 1)


def dictionary_key_repeats(dictionary: DataFrame) -> DataFrame:
    """Dictionary keys listed more than once in a scope and column."""
    grouped = dictionary.groupBy("id_tabela", "nome_coluna", "chave").agg(
        F.count(F.lit(1)).cast("bigint").alias("listagens"),
        F.count_distinct("valor").cast("bigint").alias("valores"))
    return grouped.where(F.col("listagens") > 1)


def target_vintage_conflicts(targets: DataFrame) -> DataFrame:
    """Municipal targets revised between vintages (NaN ignored)."""
    usable = targets.where(F.col("meta_taxa").isNotNull() & ~F.isnan("meta_taxa"))
    grouped = usable.groupBy("id_municipio", F.lower("rede").alias("rede"), "ano_meta").agg(
        F.count_distinct("meta_taxa").alias("__values"),
        F.count_distinct("ano_base").cast("bigint").alias("vintages"),
        F.min("meta_taxa").alias("meta_min"),
        F.max("meta_taxa").alias("meta_max"),
        F.max(F.struct(F.col("ano_base"), (-F.col("meta_taxa")).alias("neg"))).alias("__recent"))
    return (grouped.where(F.col("__values") > 1)
            .select("id_municipio", "rede", "ano_meta", "vintages", "meta_min", "meta_max",
                    (-F.col("__recent.neg")).alias("meta_recente")))


def unmatched_target_networks(ind: DataFrame, targets: DataFrame,
                              ind_uf: DataFrame, targets_uf: DataFrame) -> DataFrame:
    """Result rows with no target of the same key, year and case-folded
    network, per level and network label, with the level's target labels."""

    def level(name: str, results: DataFrame, tg: DataFrame, key: str) -> DataFrame:
        pre = results.groupBy(key, "ano", "rede").agg(F.count(F.lit(1)).alias("__n"))
        t = tg.select(F.col(key).alias("__k"), F.col("ano_meta").alias("__a"),
                      F.lower("rede").alias("__r"))
        missing = pre.join(t, (pre[key] == t["__k"]) & (pre["ano"] == t["__a"])
                           & (F.lower(pre["rede"]) == t["__r"]), "left_anti")
        labels = tg.select(F.array_sort(F.collect_set(F.lower("rede")))).scalar()
        return (missing.groupBy("rede").agg(F.sum("__n").cast("bigint").alias("linhas"))
                .select(F.lit(name).alias("nivel"), "rede", "linhas", labels.alias("rotulos_meta")))

    return level("municipio", ind, targets, "id_municipio").unionByName(
        level("uf", ind_uf, targets_uf, "sigla_uf"))


# ---------------------------------------------------------- integration

def newest_vintage_targets(targets: DataFrame) -> DataFrame:
    """Distinct target values of the newest vintage per (id_municipio,
    ano_meta, case-folded network)."""
    keyed = targets.select("id_municipio", "ano_meta", F.lower("rede").alias("__rede"),
                           "ano_base", "meta_taxa")
    newest = keyed.groupBy("id_municipio", "ano_meta", "__rede").agg(F.max("ano_base").alias("ano_base"))
    return (keyed.join(newest, ["id_municipio", "ano_meta", "__rede", "ano_base"], "left_semi")
            .select("id_municipio", "ano_meta", F.col("__rede").alias("rede"), "meta_taxa").distinct())


def latest_vintage_targets(targets: DataFrame) -> DataFrame:
    """Municipal targets as last reported: per municipality, case-folded
    network and target year, the newest vintage and its distinct target
    values (several only when that vintage repeats the key with different
    values)."""
    keyed = targets.select("id_municipio", F.lower("rede").alias("rede"), "ano_meta", "ano_base", "meta_taxa")
    newest = keyed.groupBy("id_municipio", "rede", "ano_meta").agg(F.max("ano_base").alias("ano_base"))
    return (keyed.join(newest, ["id_municipio", "rede", "ano_meta", "ano_base"], "left_semi")
            .select("id_municipio", "rede", "ano_meta", "ano_base", "meta_taxa").distinct())


def newest_targets(targets: DataFrame) -> DataFrame:
    """One target per municipality, network in lower case and target year: that
    of the newest vintage, the smallest if it has several.  NaN is no target."""
    newest = F.max(F.struct(F.col("ano_base"), (-F.col("meta_taxa")).alias("meta"))).alias("_newest")
    return (targets.where(~F.isnan("meta_taxa"))
            .groupBy("id_municipio", F.lower("rede").alias("rede"), "ano_meta").agg(newest)
            .select("id_municipio", "rede", "ano_meta", (-F.col("_newest.meta")).alias("meta_taxa")))


def integrated_latest_vintage(ind: DataFrame, dim: DataFrame, targets: DataFrame) -> DataFrame:
    """Integrated indicator matched only to the newest target vintage."""
    from alfaflow.plans.silver import indicador_integrado
    newest = newest_vintage_targets(targets)
    return indicador_integrado(ind, dim, newest)


# ------------------------------------------------------------- shares

def attainment_share_by_state(comparison: DataFrame) -> DataFrame:
    """Share of municipal comparisons meeting the target per state, year
    and network, with the mean gap."""
    mun = comparison.where(F.col("nivel") == "municipio")
    gap_ok = F.col("gap_pontos").isNotNull() & ~F.isnan("gap_pontos")
    agg = mun.groupBy("sigla_uf", "ano", "rede").agg(
        F.count("atingiu_meta").cast("bigint").alias("comparados"),
        F.count_if(F.col("atingiu_meta")).cast("bigint").alias("atingiram"),
        F.avg(F.when(gap_ok, F.col("gap_pontos"))).alias("gap_medio"))
    return agg.select("sigla_uf", "ano", "rede", "comparados", "atingiram",
                      rate_share(F.col("atingiram").cast("double"), F.col("comparados")).alias("pct_atingiram"),
                      "gap_medio")


def _student_parts(students: DataFrame, dim: DataFrame, keys: list[str]) -> DataFrame:
    """Scored-student partial sums per (ano, id_municipio, rede) joined to
    the dimension's state code; a municipality with several dimension rows
    repeats its sums."""
    parts = (students.where(F.col("proficiencia").isNotNull())
             .groupBy("ano", "id_municipio", "rede").agg(*weighted_share_parts()))
    d = dim.select(F.col("id_municipio").alias("__d_id"), *keys)
    return parts.join(d, parts["id_municipio"] == d["__d_id"], "left").drop("__d_id")


def proficiency_by_state(students: DataFrame, dim: DataFrame) -> DataFrame:
    """Scored students per state, year and network plus a national row per
    year and network, both over the same joined rows (no rounding)."""
    joined = _student_parts(students, dim, ["sigla_uf"])
    sums = [F.sum(c).alias(c) for c in ("__n", "__score_sum", "__w_hit", "__w_all")]
    agg = joined.groupingSets([["sigla_uf", "ano", "rede"], ["ano", "rede"]],
                              "sigla_uf", "ano", "rede").agg(*sums, F.grouping_id().alias("__g"))
    n, mean, share = finish_weighted_share()
    return agg.select(F.when(F.col("__g") == 0, F.lit("uf")).otherwise(F.lit("brasil")).alias("nivel"),
                      F.when(F.col("__g") == 0, F.col("sigla_uf")).alias("sigla_uf"),
                      "ano", "rede", n.alias("alunos_avaliados"), mean.alias("proficiencia_media"),
                      share.alias("pct_acima_corte_743"))


def microdata_vs_reported_rate(proficiency: DataFrame, ind: DataFrame) -> DataFrame:
    """Reported municipal rate against the weighted share recomputed from
    student microdata, per municipality, year and network."""
    p = proficiency.select(F.col("ano").alias("__a"), F.col("id_municipio").alias("__m"),
                           F.col("rede").alias("__r"), "pct_acima_corte_743", "alunos_avaliados")
    joined = ind.join(p, (ind["id_municipio"] == p["__m"]) & (ind["ano"] == p["__a"])
                      & (ind["rede"] == p["__r"]), "inner")
    return joined.select("ano", "id_municipio", "rede",
                         F.col("taxa_alfabetizacao").alias("taxa_reportada"),
                         F.col("pct_acima_corte_743").alias("taxa_microdados"),
                         "alunos_avaliados",
                         (F.col("pct_acima_corte_743") - F.col("taxa_alfabetizacao")).alias("diferenca"))


def school_proficiency_summary(students: DataFrame) -> DataFrame:
    """Scored students per school and year: count, mean score, weighted
    share at or above the cut-off (no rounding)."""
    agg = (students.where(F.col("proficiencia").isNotNull())
           .groupBy("ano", "id_municipio", "id_escola").agg(*weighted_share_parts()))
    n, mean, share = finish_weighted_share()
    return agg.select("ano", "id_municipio", "id_escola", n.alias("alunos_avaliados"),
                      mean.alias("proficiencia_media"), share.alias("pct_acima_corte_743"))


def participation_by_municipality(raw_students: DataFrame) -> DataFrame:
    """Attendance and scoring coverage per municipality, year and network
    code, from the raw microdata."""
    agg = (raw_students.where(F.col("id_aluno").isNotNull())
           .groupBy("ano", "id_municipio", "rede").agg(
               F.count(F.lit(1)).cast("bigint").alias("alunos"),
               F.count_if(F.col("presenca") == "1").cast("bigint").alias("presentes"),
               F.count("proficiencia").cast("bigint").alias("avaliados")))
    return agg.select("ano", "id_municipio", "rede", "alunos", "presentes", "avaliados",
                      (F.lit(100.0) * F.col("presentes") / F.col("alunos")).alias("taxa_presenca"),
                      (F.lit(100.0) * F.col("avaliados") / F.col("alunos")).alias("taxa_avaliacao"))


def school_network_mix(raw_students: DataFrame) -> DataFrame:
    """Per school and year: students, present students, the number of
    distinct network codes and the main code (most students; smallest code
    on ties), to flag schools reported under several networks.

    Counted per (school, code) first with partial aggregation, then per
    school, so a large school never lands whole on one task.
    """
    rows = raw_students.where(F.col("id_aluno").isNotNull())
    per_code = rows.groupBy("ano", "id_municipio", "id_escola", "rede").agg(
        F.count(F.lit(1)).alias("__n"), F.count_if(F.col("presenca") == "1").alias("__p"))
    main = F.min(F.when(F.col("rede").isNotNull(), F.struct((-F.col("__n")).alias("neg"), F.col("rede"))))
    agg = per_code.groupBy("ano", "id_municipio", "id_escola").agg(
        F.sum("__n").cast("bigint").alias("alunos"), F.sum("__p").cast("bigint").alias("presentes"),
        F.count("rede").cast("bigint").alias("redes"), main.alias("__main"))
    return agg.select("ano", "id_municipio", "id_escola", "alunos", "presentes", "redes",
                      F.col("__main.rede").alias("rede_principal"))


def network_inequality_by_state(raw_students: DataFrame, dim: DataFrame) -> DataFrame:
    """Weighted literacy share of private versus municipal network students
    per state and year."""
    scored = raw_students.where(F.col("id_aluno").isNotNull() & F.col("proficiencia").isNotNull()
                                & F.col("rede").isin(PRIVATE_NETWORK, MUNICIPAL_NETWORK))
    scored = scored.select("ano", F.col("id_municipio").cast("string").alias("id_municipio"),
                           F.col("rede").cast("string").alias("rede"), "proficiencia", "peso_aluno")
    joined = _student_parts(scored, dim, ["sigla_uf"])
    hit, total = F.col("__w_hit"), F.col("__w_all")

    def share(code: str) -> Column:
        num = F.sum(F.when(F.col("rede") == code, F.coalesce(hit, F.lit(0.0))))
        den = F.sum(F.when(F.col("rede") == code, total))
        return rate_share(num, den)

    agg = joined.groupBy("sigla_uf", "ano").agg(share(PRIVATE_NETWORK).alias("pct_privada"),
                                                share(MUNICIPAL_NETWORK).alias("pct_municipal"))
    return agg.select("sigla_uf", "ano", "pct_privada", "pct_municipal",
                      (F.col("pct_privada") - F.col("pct_municipal")).alias("diferenca"))


# ------------------------------------------------------------- trends

def yearly_rates(ind: DataFrame) -> DataFrame:
    """Mean rate per (id_municipio, serie, rede, ano), NULL and NaN rates
    ignored; keys without any usable rate are dropped."""
    usable = F.when(~F.isnan("taxa_alfabetizacao"), F.col("taxa_alfabetizacao"))
    return (ind.where(F.col("ano").isNotNull())
            .groupBy("id_municipio", "serie", "rede", "ano").agg(F.avg(usable).alias("taxa"))
            .where(F.col("taxa").isNotNull()))


def rate_change_year_over_year(ind: DataFrame) -> DataFrame:
    """Change from the previous reported year per municipality, grade and
    network.  The window runs over one row per year of a key, so its
    partitions stay small however many raw rows a municipality has."""
    points = yearly_rates(ind)
    w = Window.partitionBy("id_municipio", "serie", "rede").orderBy("ano")
    with_prev = points.select("*", F.lag("ano").over(w).alias("ano_anterior"),
                              F.lag("taxa").over(w).alias("taxa_anterior"))
    return (with_prev.where(F.col("ano_anterior").isNotNull())
            .select("id_municipio", "serie", "rede", "ano", "taxa", "ano_anterior", "taxa_anterior",
                    (F.col("taxa") - F.col("taxa_anterior")).alias("variacao")))


def top_improving_municipalities(changes: DataFrame, dim: DataFrame, k: int = 20) -> DataFrame:
    """The k largest rises, with the smallest name and state code of each
    municipality (the dimension may hold several)."""
    top = top_k(changes, [F.col("variacao").desc_nulls_last(), F.col("id_municipio"), F.col("serie"),
                          F.col("rede"), F.col("ano")], k)
    names = dim.groupBy("id_municipio").agg(F.min("nome_municipio").alias("nome_municipio"),
                                            F.min("sigla_uf").alias("sigla_uf"))
    joined = top.join(names, "id_municipio", "left")
    return (joined.select("id_municipio", "nome_municipio", "sigla_uf", "serie", "rede", "ano", "variacao")
            .orderBy(F.col("variacao").desc_nulls_last(), "id_municipio", "serie", "rede", "ano"))


def projected_2030_attainment(ind: DataFrame, targets: DataFrame,
                              year: int = PROJECTION_YEAR) -> DataFrame:
    """Least-squares line of the yearly rate per municipality, grade and
    network, evaluated at ``year`` and compared with that year's target of
    the newest vintage (smallest value if the vintage holds several)."""
    points = yearly_rates(ind)
    x = (F.col("ano") - F.lit(year)).cast("double")
    y = F.col("taxa")
    fit = points.groupBy("id_municipio", "serie", "rede").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"))
    fit = fit.where(F.col("n") >= 2)
    slope = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / \
        (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx"))
    # x is centred on the projection year, so the intercept is the projection.
    fit = fit.select("id_municipio", "serie", "rede", F.col("n").cast("bigint").alias("anos"),
                     slope.alias("inclinacao"),
                     ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("projecao_2030"))
    goal = (targets.where(F.col("ano_meta") == year)
            .groupBy(F.col("id_municipio").alias("__t_id"), F.lower("rede").alias("__t_rede"), "ano_base")
            .agg(F.min("meta_taxa").alias("meta"))
            .groupBy("__t_id", "__t_rede").agg(F.max(F.struct("ano_base", "meta")).alias("__g"))
            .select("__t_id", "__t_rede", F.col("__g.meta").alias("meta_2030")))
    joined = fit.join(goal, (fit["id_municipio"] == goal["__t_id"])
                      & (F.lower(fit["rede"]) == goal["__t_rede"]), "left")
    at_risk = ~safe_ge("projecao_2030", "meta_2030")
    return joined.select("id_municipio", "serie", "rede", "anos", "inclinacao", "projecao_2030", "meta_2030",
                         F.when(F.col("meta_2030").isNull() | F.col("projecao_2030").isNull(),
                                F.lit(None).cast("boolean"))
                         .when(F.isnan("meta_2030") | F.isnan("projecao_2030"), F.lit(False))
                         .otherwise(at_risk).alias("em_risco"))


# ------------------------------------------------------------- events

def event_vs_official_gap(ind: DataFrame, events: DataFrame) -> DataFrame:
    """Newest streamed rate against the official rate per municipality-year."""
    e = events.select(F.col("id_municipio").alias("__e_id"), F.col("ano").alias("__e_ano"),
                      F.col("taxa_alfabetizacao_evento").alias("taxa_evento"), "timestamp_evento")
    joined = ind.join(e, (ind["id_municipio"] == e["__e_id"]) & (ind["ano"] == e["__e_ano"]), "inner")
    return (joined.select("ano", "id_municipio", "serie", "rede",
                          F.col("taxa_alfabetizacao").alias("taxa_oficial"), "taxa_evento", "timestamp_evento")
            .distinct()
            .withColumn("diferenca", F.col("taxa_evento") - F.col("taxa_oficial")))


def event_freshness_by_state(events: DataFrame, dim: DataFrame) -> DataFrame:
    """Per state and event year: the newest event time, the municipalities
    with an event and the share of the state's directory municipalities they
    make up.  Events of municipalities missing from the directory are left
    out (they are reported by the orphan-event analysis); directory rows
    without a state code form their own group."""
    states = dim.select("id_municipio", "sigla_uf").distinct()
    per_state = states.groupBy("sigla_uf").agg(F.count_distinct("id_municipio").alias("municipios"))
    joined = events.join(states, "id_municipio", "inner")
    agg = joined.groupBy("sigla_uf", "ano").agg(
        F.max("timestamp_evento").alias("ultimo_evento"),
        F.count_distinct("id_municipio").alias("municipios_com_evento"))
    per_state = per_state.withColumnRenamed("sigla_uf", "__uf")
    return (agg.join(per_state, agg["sigla_uf"].eqNullSafe(per_state["__uf"]), "left")
            .select("sigla_uf", "ano", "ultimo_evento",
                    F.col("municipios_com_evento").cast("bigint"), F.col("municipios").cast("bigint"),
                    (F.lit(100.0) * F.col("municipios_com_evento") / F.col("municipios")).alias("pct_com_evento")))


def late_event_report(messages: DataFrame, message_range: int = MESSAGE_RANGE) -> DataFrame:
    """Per municipality and year: events, late events (an earlier message of
    the key has a strictly newer time) and the largest lag in seconds.

    The running maximum over message order is computed in two levels so no
    single task sorts a whole hot key: the maxima of fixed message-id ranges
    are carried forward first, then each range is scanned on its own.
    """
    decoded = decode_messages(messages)
    ev = decoded.select("message_id", F.col("id_municipio"), whole_number("ano").alias("ano"),
                        event_time("timestamp_evento").alias("ts"))
    ev = ev.where(F.col("id_municipio").isNotNull() & F.col("ts").isNotNull())
    ev = ev.withColumn("__range", F.floor(F.col("message_id") / F.lit(message_range)))
    keys = ["id_municipio", "ano", "__range"]
    # Redelivered copies collapse in a grouped step with map-side partial
    # aggregation, so even a message copied many times costs one row per task.
    ev = ev.dropDuplicates([*keys, "message_id"])
    range_max = ev.groupBy(*keys).agg(F.max("ts").alias("__range_max"))
    carried = range_max.select(*keys, F.max("__range_max").over(
        Window.partitionBy("id_municipio", "ano").orderBy("__range")
        .rowsBetween(Window.unboundedPreceding, -1)).alias("__before"))
    inner = Window.partitionBy(*keys).orderBy("message_id").rowsBetween(Window.unboundedPreceding, -1)
    scanned = ev.select(*keys, "message_id", "ts", F.max("ts").over(inner).alias("__prev"))
    same = [scanned[k].eqNullSafe(carried[k]) for k in keys]
    joined = scanned.join(carried, same[0] & same[1] & same[2], "left").select(
        *[scanned[k] for k in keys], "ts", "__prev", "__before")
    earlier = F.greatest(F.col("__prev"), F.col("__before"))
    lag = F.when(earlier > F.col("ts"),
                 F.unix_micros(earlier) - F.unix_micros(F.col("ts")))
    return (joined.groupBy("id_municipio", "ano").agg(
        F.count(F.lit(1)).cast("bigint").alias("eventos"),
        F.count(lag).cast("bigint").alias("atrasados"),
        (F.max(lag) / F.lit(1_000_000.0)).alias("atraso_max_s")))


def event_rate_history(messages: DataFrame) -> DataFrame:
    """Dated history of each municipality-year's rate, from all its events.

    Neighbouring events with equal rates form one period, valid from its first
    event to the next period's, the last one for good.  Of events with the same
    time the greatest message id counts.  Events without a municipality or a time
    have no place in it; a missing year is a year of its own, a missing rate a
    rate.  Days cut the order, so a municipality with a large share of the events
    is never sorted in one task.
    """
    keys = ["id_municipio", "ano"]
    events = decode_messages(messages).select(
        "message_id", "id_municipio", whole_number("ano").alias("ano"), event_time("timestamp_evento").alias("quando"),
        numeric_text("taxa_alfabetizacao").alias("taxa"))
    events = (events.where(F.col("id_municipio").isNotNull() & F.col("quando").isNotNull())
              .withColumn("dia", F.to_date("quando")))
    last = F.max(F.struct("message_id", "taxa")).alias("_last")
    timed = (events.repartition("id_municipio", "ano", "dia").groupBy(*keys, "dia", "quando").agg(last)
             .select(*keys, "dia", "quando", "_last.taxa"))
    return equal_series(timed, keys, "dia", "quando", "taxa").select(
        *keys, "taxa", F.col("first").alias("valido_de"), F.col("next").alias("valido_ate"),
        F.col("rows").alias("eventos"))


QUARANTINE_REASONS = ("json_invalido", "sem_municipio", "ano_invalido", "taxa_invalida", "horario_invalido")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Queue messages with ``motivo``: the first reason the payload cannot
    be used as an indicator update, or NULL when it can."""
    d = decode_messages(messages)
    rate = numeric_text("taxa_alfabetizacao")
    motivo = (F.when(F.col("_corrupt").isNotNull(), F.lit("json_invalido"))
              .when(F.col("id_municipio").isNull(), F.lit("sem_municipio"))
              .when(whole_number("ano").isNull(), F.lit("ano_invalido"))
              .when(rate.isNull() | F.isnan(rate) | (rate < 0) | (rate > 100), F.lit("taxa_invalida"))
              .when(event_time("timestamp_evento").isNull(), F.lit("horario_invalido")))
    return d.select(*messages.columns, motivo.alias("motivo"))


def quarantine_bad_events(messages: DataFrame) -> DataFrame:
    """One row per distinct failing message with its first failing reason.
    Only failing messages are shuffled to drop redelivered copies."""
    failing = classify_messages(messages).where(F.col("motivo").isNotNull())
    return failing.dropDuplicates(["message_id"]).select("message_id", "publish_time", "motivo", "data")


def valid_messages(messages: DataFrame) -> DataFrame:
    """Messages that pass every test, unchanged."""
    return classify_messages(messages).where(F.col("motivo").isNull()).select(*messages.columns)


def split_messages(messages: DataFrame, quarantine_path: str, valid_path: str) -> None:
    """Write the failing messages (one row per message id, with the first
    reason) and the usable ones (every delivery, unchanged) to their own
    tables."""
    quarantine_bad_events(messages).write.mode("overwrite").parquet(quarantine_path)
    valid_messages(messages).write.mode("overwrite").parquet(valid_path)


# ----------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) for the analyses.

_SHARE = ("CASE WHEN sum(peso_aluno) IS NULL OR sum(peso_aluno) = 0 THEN NULL ELSE 100.0 * "
          "COALESCE(sum(CASE WHEN proficiencia >= 743 AND NOT isnan(proficiencia) THEN peso_aluno END), 0)"
          " / sum(peso_aluno) END")

DUPLICATE_STUDENT_KEYS_SQL = with_silver("""
SELECT ano, id_aluno, CAST(sum(n) AS BIGINT) AS copias, CAST(count(*) AS BIGINT) AS versoes
FROM (SELECT ano, id_municipio, id_escola, id_aluno, serie, rede, presenca, alfabetizado, proficiencia,
        peso_aluno, count(*) AS n FROM s_alunos GROUP BY ALL)
GROUP BY ano, id_aluno HAVING sum(n) > 1""")

ORPHAN_INDICATOR_SQL = with_silver("""
SELECT id_municipio, CAST(count(*) AS BIGINT) AS linhas, CAST(count(DISTINCT ano) AS BIGINT) AS anos
FROM s_indicador_municipio i
WHERE NOT EXISTS (SELECT 1 FROM s_dim_municipio m WHERE m.id_municipio = i.id_municipio)
GROUP BY id_municipio""")

ORPHAN_STUDENT_SQL = with_silver("""
SELECT id_municipio, CAST(count(*) AS BIGINT) AS alunos, CAST(count(DISTINCT id_escola) AS BIGINT) AS escolas
FROM s_alunos a
WHERE NOT EXISTS (SELECT 1 FROM s_dim_municipio m WHERE m.id_municipio = a.id_municipio)
GROUP BY id_municipio""")

ORPHAN_EVENT_SQL = with_silver("""
SELECT id_municipio, CAST(count(*) AS BIGINT) AS chaves FROM s_eventos_indicador e
WHERE NOT EXISTS (SELECT 1 FROM s_dim_municipio m WHERE m.id_municipio = e.id_municipio)
GROUP BY id_municipio""")

UNDECODED_CODES_SQL = """
WITH codes AS (
  SELECT 'municipio' AS id_tabela, 'serie' AS nome_coluna, CAST(serie AS VARCHAR) AS chave FROM indicador_municipio
  UNION ALL SELECT 'municipio', 'rede', CAST(rede AS VARCHAR) FROM indicador_municipio
  UNION ALL SELECT 'uf', 'serie', CAST(serie AS VARCHAR) FROM indicador_uf
  UNION ALL SELECT 'uf', 'rede', CAST(rede AS VARCHAR) FROM indicador_uf
  UNION ALL SELECT 'alunos', 'serie', CAST(serie AS VARCHAR) FROM alunos
  UNION ALL SELECT 'alunos', 'rede', CAST(rede AS VARCHAR) FROM alunos
  UNION ALL SELECT 'alunos', 'presenca', CAST(presenca AS VARCHAR) FROM alunos
  UNION ALL SELECT 'alunos', 'alfabetizado', CAST(alfabetizado AS VARCHAR) FROM alunos)
SELECT id_tabela, nome_coluna, chave, CAST(count(*) AS BIGINT) AS linhas FROM codes c
WHERE chave IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM dicionario d WHERE d.id_tabela = c.id_tabela AND d.nome_coluna = c.nome_coluna
    AND d.chave = c.chave)
GROUP BY ALL"""

DIMENSION_NAME_CONFLICTS_SQL = with_silver("""
SELECT id_municipio, CAST(count(*) AS BIGINT) AS variantes,
  list_sort(list_distinct(list(nome_municipio))) AS nomes
FROM s_dim_municipio GROUP BY id_municipio HAVING count(*) > 1""")

DICTIONARY_KEY_REPEATS_SQL = """
SELECT id_tabela, nome_coluna, chave, CAST(count(*) AS BIGINT) AS listagens,
  CAST(count(DISTINCT valor) AS BIGINT) AS valores
FROM dicionario GROUP BY ALL HAVING count(*) > 1"""

TARGET_VINTAGE_CONFLICTS_SQL = with_silver("""
SELECT id_municipio, lower(rede) AS rede, ano_meta, CAST(count(DISTINCT ano_base) AS BIGINT) AS vintages,
  min(meta_taxa) AS meta_min, max(meta_taxa) AS meta_max,
  -max((ano_base, -meta_taxa))[2] AS meta_recente
FROM s_metas_municipio WHERE meta_taxa IS NOT NULL AND NOT isnan(meta_taxa)
GROUP BY id_municipio, lower(rede), ano_meta HAVING count(DISTINCT meta_taxa) > 1""")

UNMATCHED_TARGET_NETWORKS_SQL = with_silver("""
SELECT 'municipio' AS nivel, rede, CAST(count(*) AS BIGINT) AS linhas,
  (SELECT list_sort(list_distinct(list(lower(rede)))) FROM s_metas_municipio) AS rotulos_meta
FROM s_indicador_municipio i WHERE NOT EXISTS (
  SELECT 1 FROM s_metas_municipio t WHERE t.id_municipio = i.id_municipio AND t.ano_meta = i.ano
    AND lower(t.rede) = lower(i.rede))
GROUP BY rede
UNION ALL
SELECT 'uf', rede, CAST(count(*) AS BIGINT),
  (SELECT list_sort(list_distinct(list(lower(rede)))) FROM s_metas_uf)
FROM s_indicador_uf i WHERE NOT EXISTS (
  SELECT 1 FROM s_metas_uf t WHERE t.sigla_uf = i.sigla_uf AND t.ano_meta = i.ano
    AND lower(t.rede) = lower(i.rede))
GROUP BY rede""")

INTEGRATED_LATEST_VINTAGE_SQL = with_silver("""
SELECT i.ano, i.id_municipio, m.nome_municipio, m.sigla_uf, m.nome_regiao, i.serie, i.rede,
  i.taxa_alfabetizacao, i.media_portugues, t.meta_taxa AS meta_taxa_ano,
  CAST(NULL AS DOUBLE) AS taxa_evento_recente, CAST(NULL AS TIMESTAMP) AS timestamp_evento_recente
FROM s_indicador_municipio i
LEFT JOIN s_dim_municipio m ON i.id_municipio = m.id_municipio
LEFT JOIN newest t ON i.id_municipio = t.id_municipio AND i.ano = t.ano_meta AND lower(i.rede) = t.rede""",
"""newest AS (
  SELECT DISTINCT id_municipio, ano_meta, lower(rede) AS rede, meta_taxa FROM s_metas_municipio t
  WHERE ano_base = (SELECT max(ano_base) FROM s_metas_municipio u WHERE u.id_municipio = t.id_municipio
    AND u.ano_meta = t.ano_meta AND lower(u.rede) = lower(t.rede)))""")

LATEST_VINTAGE_TARGETS_SQL = with_silver("""
SELECT DISTINCT id_municipio, lower(rede) AS rede, ano_meta, ano_base, meta_taxa FROM s_metas_municipio t
WHERE ano_base = (SELECT max(ano_base) FROM s_metas_municipio u WHERE u.id_municipio = t.id_municipio
  AND u.ano_meta = t.ano_meta AND lower(u.rede) = lower(t.rede))""")

ATTAINMENT_SHARE_SQL = with_gold("""
SELECT sigla_uf, ano, rede, CAST(count(atingiu_meta) AS BIGINT) AS comparados,
  CAST(count_if(atingiu_meta) AS BIGINT) AS atingiram,
  CASE WHEN count(atingiu_meta) = 0 THEN NULL ELSE 100.0 * count_if(atingiu_meta) / count(atingiu_meta) END
    AS pct_atingiram,
  avg(CASE WHEN NOT isnan(gap_pontos) THEN gap_pontos END) AS gap_medio
FROM g_meta_vs_resultado WHERE nivel = 'municipio' GROUP BY sigla_uf, ano, rede""")

PROFICIENCY_BY_STATE_SQL = with_silver(f"""
SELECT 'uf' AS nivel, sigla_uf, ano, rede, CAST(count(*) AS BIGINT) AS alunos_avaliados,
  avg(proficiencia) AS proficiencia_media, {_SHARE} AS pct_acima_corte_743
FROM joined GROUP BY sigla_uf, ano, rede
UNION ALL
SELECT 'brasil', CAST(NULL AS VARCHAR), ano, rede, CAST(count(*) AS BIGINT), avg(proficiencia), {_SHARE}
FROM joined GROUP BY ano, rede""",
"""joined AS (SELECT a.*, m.sigla_uf FROM s_alunos a LEFT JOIN s_dim_municipio m
  ON a.id_municipio = m.id_municipio WHERE a.proficiencia IS NOT NULL)""")

MICRODATA_VS_REPORTED_SQL = with_gold("""
SELECT i.ano, i.id_municipio, i.rede, i.taxa_alfabetizacao AS taxa_reportada,
  p.pct_acima_corte_743 AS taxa_microdados, p.alunos_avaliados,
  p.pct_acima_corte_743 - i.taxa_alfabetizacao AS diferenca
FROM s_indicador_municipio i JOIN g_proficiencia_municipio p
  ON i.id_municipio = p.id_municipio AND i.ano = p.ano AND i.rede = p.rede""")

SCHOOL_PROFICIENCY_SQL = with_silver(f"""
SELECT ano, id_municipio, id_escola, CAST(count(*) AS BIGINT) AS alunos_avaliados,
  avg(proficiencia) AS proficiencia_media, {_SHARE} AS pct_acima_corte_743
FROM s_alunos WHERE proficiencia IS NOT NULL GROUP BY ano, id_municipio, id_escola""")

PARTICIPATION_SQL = """
SELECT ano, id_municipio, rede, CAST(count(*) AS BIGINT) AS alunos,
  CAST(count_if(presenca = '1') AS BIGINT) AS presentes, CAST(count(proficiencia) AS BIGINT) AS avaliados,
  100.0 * count_if(presenca = '1') / count(*) AS taxa_presenca,
  100.0 * count(proficiencia) / count(*) AS taxa_avaliacao
FROM alunos WHERE id_aluno IS NOT NULL GROUP BY ano, id_municipio, rede"""

SCHOOL_NETWORK_MIX_SQL = """
SELECT ano, id_municipio, id_escola, CAST(sum(n) AS BIGINT) AS alunos, CAST(sum(p) AS BIGINT) AS presentes,
  CAST(count(rede) AS BIGINT) AS redes,
  arg_min(rede, (-n, rede)) FILTER (WHERE rede IS NOT NULL) AS rede_principal
FROM (SELECT ano, id_municipio, id_escola, rede, count(*) AS n, count_if(presenca = '1') AS p
      FROM alunos WHERE id_aluno IS NOT NULL GROUP BY ALL)
GROUP BY ano, id_municipio, id_escola"""

NETWORK_INEQUALITY_SQL = with_silver("""
SELECT sigla_uf, ano, pct_privada, pct_municipal, pct_privada - pct_municipal AS diferenca FROM (
  SELECT sigla_uf, ano,
    CASE WHEN sum(CASE WHEN rede = '4' THEN peso_aluno END) IS NULL
           OR sum(CASE WHEN rede = '4' THEN peso_aluno END) = 0 THEN NULL
         ELSE 100.0 * COALESCE(sum(CASE WHEN rede = '4' AND proficiencia >= 743 AND NOT isnan(proficiencia)
           THEN peso_aluno END), 0) / sum(CASE WHEN rede = '4' THEN peso_aluno END) END AS pct_privada,
    CASE WHEN sum(CASE WHEN rede = '3' THEN peso_aluno END) IS NULL
           OR sum(CASE WHEN rede = '3' THEN peso_aluno END) = 0 THEN NULL
         ELSE 100.0 * COALESCE(sum(CASE WHEN rede = '3' AND proficiencia >= 743 AND NOT isnan(proficiencia)
           THEN peso_aluno END), 0) / sum(CASE WHEN rede = '3' THEN peso_aluno END) END AS pct_municipal
  FROM (SELECT a.*, m.sigla_uf FROM alunos a LEFT JOIN s_dim_municipio m ON a.id_municipio = m.id_municipio
        WHERE a.id_aluno IS NOT NULL AND a.proficiencia IS NOT NULL AND a.rede IN ('3', '4'))
  GROUP BY sigla_uf, ano)""")

_YEARLY = """yearly AS (
  SELECT id_municipio, serie, rede, ano,
    avg(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END) AS taxa
  FROM s_indicador_municipio WHERE ano IS NOT NULL GROUP BY id_municipio, serie, rede, ano
  HAVING avg(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END) IS NOT NULL),
changes AS (
  SELECT * FROM (SELECT id_municipio, serie, rede, ano, taxa,
    lag(ano) OVER w AS ano_anterior, lag(taxa) OVER w AS taxa_anterior
    FROM yearly WINDOW w AS (PARTITION BY id_municipio, serie, rede ORDER BY ano))
  WHERE ano_anterior IS NOT NULL)"""

RATE_CHANGE_SQL = with_silver("""
SELECT id_municipio, serie, rede, ano, taxa, ano_anterior, taxa_anterior, taxa - taxa_anterior AS variacao
FROM changes""", _YEARLY)

TOP_IMPROVING_SQL = with_silver("""
SELECT c.id_municipio, n.nome_municipio, n.sigla_uf, c.serie, c.rede, c.ano, c.taxa - c.taxa_anterior AS variacao
FROM changes c LEFT JOIN (SELECT id_municipio, min(nome_municipio) AS nome_municipio, min(sigla_uf) AS sigla_uf
  FROM s_dim_municipio GROUP BY id_municipio) n ON c.id_municipio = n.id_municipio
ORDER BY variacao DESC NULLS LAST, c.id_municipio NULLS FIRST, c.serie NULLS FIRST, c.rede NULLS FIRST, c.ano
LIMIT 20""", _YEARLY)

PROJECTED_2030_SQL = with_silver("""
SELECT f.id_municipio, f.serie, f.rede, f.anos, f.inclinacao, f.projecao_2030, g.meta_2030,
  CASE WHEN g.meta_2030 IS NULL OR f.projecao_2030 IS NULL THEN NULL
       WHEN isnan(g.meta_2030) OR isnan(f.projecao_2030) THEN false
       ELSE f.projecao_2030 < g.meta_2030 END AS em_risco
FROM (SELECT id_municipio, serie, rede, CAST(count(*) AS BIGINT) AS anos,
        regr_slope(taxa, ano - 2030) AS inclinacao, regr_intercept(taxa, ano - 2030) AS projecao_2030
      FROM yearly GROUP BY id_municipio, serie, rede HAVING count(*) >= 2) f
LEFT JOIN (SELECT id_municipio, rede, max((ano_base, meta))[2] AS meta_2030
           FROM (SELECT id_municipio, lower(rede) AS rede, ano_base, min(meta_taxa) AS meta
                 FROM s_metas_municipio WHERE ano_meta = 2030 GROUP BY id_municipio, lower(rede), ano_base)
           GROUP BY id_municipio, rede) g
  ON f.id_municipio = g.id_municipio AND lower(f.rede) = g.rede""", _YEARLY)

EVENT_VS_OFFICIAL_SQL = with_silver("""
SELECT *, taxa_evento - taxa_oficial AS diferenca FROM (
  SELECT DISTINCT i.ano, i.id_municipio, i.serie, i.rede, i.taxa_alfabetizacao AS taxa_oficial,
    e.taxa_alfabetizacao_evento AS taxa_evento, e.timestamp_evento
  FROM s_indicador_municipio i JOIN s_eventos_indicador e ON i.id_municipio = e.id_municipio AND i.ano = e.ano)""")

EVENT_FRESHNESS_SQL = with_silver("""
SELECT e.sigla_uf, e.ano, e.ultimo_evento, e.municipios_com_evento, s.municipios,
  100.0 * e.municipios_com_evento / s.municipios AS pct_com_evento
FROM (SELECT m.sigla_uf, v.ano, max(v.timestamp_evento) AS ultimo_evento,
        CAST(count(DISTINCT v.id_municipio) AS BIGINT) AS municipios_com_evento
      FROM s_eventos_indicador v JOIN (SELECT DISTINCT id_municipio, sigla_uf FROM s_dim_municipio) m
        ON v.id_municipio = m.id_municipio
      GROUP BY m.sigla_uf, v.ano) e
LEFT JOIN (SELECT sigla_uf, CAST(count(DISTINCT id_municipio) AS BIGINT) AS municipios
           FROM s_dim_municipio GROUP BY sigla_uf) s
  ON e.sigla_uf IS NOT DISTINCT FROM s.sigla_uf""")

LATE_EVENT_SQL = with_silver("""
SELECT id_municipio, ano, CAST(count(*) AS BIGINT) AS eventos, CAST(count(lag_us) AS BIGINT) AS atrasados,
  max(lag_us) / 1000000.0 AS atraso_max_s
FROM (SELECT id_municipio, ano,
        CASE WHEN prev > timestamp_evento THEN epoch_us(prev) - epoch_us(timestamp_evento) END AS lag_us
      FROM (SELECT *, max(timestamp_evento) OVER (PARTITION BY id_municipio, ano ORDER BY message_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
            FROM (SELECT DISTINCT message_id, id_municipio, ano, timestamp_evento FROM typed_event
                  WHERE id_municipio IS NOT NULL AND timestamp_evento IS NOT NULL)))
GROUP BY id_municipio, ano""")

QUARANTINE_SQL = with_silver("""
SELECT message_id, publish_time, motivo, data FROM (
  SELECT DISTINCT p.message_id, p.publish_time, p.data,
    CASE WHEN p._corrupt IS NOT NULL THEN 'json_invalido'
         WHEN p.id_municipio IS NULL THEN 'sem_municipio'
         WHEN t.ano IS NULL THEN 'ano_invalido'
         WHEN t.taxa_alfabetizacao_evento IS NULL OR isnan(t.taxa_alfabetizacao_evento)
           OR t.taxa_alfabetizacao_evento < 0 OR t.taxa_alfabetizacao_evento > 100 THEN 'taxa_invalida'
         WHEN t.timestamp_evento IS NULL THEN 'horario_invalido' END AS motivo
  FROM payload p JOIN typed_event t ON p.message_id = t.message_id AND p.data = t.data)
WHERE motivo IS NOT NULL""")

EVENT_RATE_HISTORY_SQL = with_silver("""
SELECT id_municipio, ano, any_value(taxa) AS taxa, min(ts) AS valido_de,
  lead(min(ts)) OVER (PARTITION BY id_municipio, ano ORDER BY min(ts)) AS valido_ate, count(*) AS eventos
FROM (SELECT *, sum(novo) OVER (PARTITION BY id_municipio, ano ORDER BY ts) AS periodo FROM changes)
GROUP BY id_municipio, ano, periodo""", """
timed AS (
  SELECT id_municipio, ano, timestamp_evento AS ts, taxa_alfabetizacao_evento AS taxa FROM typed_event
  WHERE id_municipio IS NOT NULL AND timestamp_evento IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_municipio, ano, timestamp_evento ORDER BY message_id DESC) = 1),
changes AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR taxa IS DISTINCT FROM lag(taxa) OVER w THEN 1 ELSE 0 END AS novo
  FROM timed WINDOW w AS (PARTITION BY id_municipio, ano ORDER BY ts))""")
