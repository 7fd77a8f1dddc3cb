"""Models over municipalities: k-means profiles, a next-cycle rate forecast
and a classifier of the risk of missing the 2030 target.

Features are built with grouped aggregations over the full tables; model
fitting uses Spark ML, and the k-means loop keeps only the k centroids on
the driver while every pass over the points is a Spark job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from alfaflow.operators.aggregates import finish_weighted_share, weighted_share_parts
from alfaflow.plans.analysis import yearly_rates
from alfaflow.session import checkpoint_root

PROFILE_FEATURES = ("taxa", "media", "pct")
PROFILE_CLUSTERS = 5


# ------------------------------------------------------------- profiles

def municipality_features(ind: DataFrame, students: DataFrame) -> DataFrame:
    """Per municipality: mean rate of its latest year, mean score and
    weighted share at or above 743; ids lacking any feature are left out."""
    usable = F.when(~F.isnan("taxa_alfabetizacao"), F.col("taxa_alfabetizacao"))
    latest_year = ind.groupBy("id_municipio").agg(F.max("ano").alias("ano"))
    taxa = (ind.join(latest_year, ["id_municipio", "ano"], "left_semi")
            .groupBy("id_municipio").agg(F.avg(usable).alias("taxa")))
    scored = students.where(F.col("proficiencia").isNotNull() & ~F.isnan("proficiencia"))
    parts = scored.groupBy("id_municipio").agg(*weighted_share_parts())
    _, mean, share = finish_weighted_share()
    micro = parts.select("id_municipio", mean.alias("media"), share.alias("pct"))
    feats = taxa.join(micro, "id_municipio", "inner")
    return feats.where(F.col("taxa").isNotNull() & F.col("media").isNotNull() & F.col("pct").isNotNull()
                       & F.col("id_municipio").isNotNull())


def standardise(df: DataFrame, columns=PROFILE_FEATURES) -> DataFrame:
    """Subtract the mean and divide by the population standard deviation
    (a constant feature becomes 0)."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    out = []
    for c in columns:
        sd = stats[f"s_{c}"] or 0.0
        out.append(((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(sd if sd > 0 else 1.0)).alias(c))
    return df.select("id_municipio", *out)


def _distances(centroids: list[tuple[float, ...]], columns=PROFILE_FEATURES) -> Column:
    """Array of squared distances from the point to each centroid.

    Written as one higher-order ``transform`` over a literal array of
    centroids, so the expression stays small for any k.
    """
    cents = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centroids])
    return F.transform(cents, lambda c: sum(((F.col(name) - c[i]) * (F.col(name) - c[i])
                                             for i, name in enumerate(columns)), F.lit(0.0)))


def _nearest(values: Column) -> Column:
    """Struct (v, i) of the smallest array element and its index; structs
    compare by value first, so ties go to the lowest index."""
    return F.array_min(F.transform(values, lambda v, i: F.struct(v.alias("v"), i.alias("i"))))


def _assign(points: DataFrame, centroids: list[tuple[float, ...]]) -> DataFrame:
    """Nearest centroid per point (lowest index on ties), its squared
    distance ``d2`` and the distances to all centroids ``__d``."""
    with_d = points.select("*", _distances(centroids).alias("__d"))
    best = with_d.select("*", _nearest(F.col("__d")).alias("__best"))
    return best.select(*with_d.columns, F.col("__best.v").alias("d2"), F.col("__best.i").alias("cluster"))


def _centroids(assigned: DataFrame, k: int) -> tuple[list[tuple[float, ...]], list[int]]:
    rows = {r["cluster"]: r for r in assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in PROFILE_FEATURES]).collect()}
    cents, sizes = [], []
    for i in range(k):
        r = rows.get(i)
        cents.append(tuple(r[c] for c in PROFILE_FEATURES) if r else None)
        sizes.append(r["n"] if r else 0)
    return cents, sizes


def _fitted_centroids(points: DataFrame, k: int) -> list[tuple[float, ...]]:
    """Centroids of Spark's own k-means, the start of the improvement moves."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    vectors = VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="features").transform(points)
    found = KMeans(k=max(k, 2), seed=17, maxIter=100).fit(vectors).clusterCenters()
    cents = [tuple(float(v) for v in c) for c in found][:k]
    return cents + cents[:1] * (k - len(cents))


def kmeans_profiles(points: DataFrame, k: int = PROFILE_CLUSTERS, tol: float = 1e-10) -> DataFrame:
    """k-means that ends only when no single reassignment lowers the total
    squared distance.

    Starts from Spark ML's centroids.  Passes of assignment and means run
    until centroids stand still; then every point whose own move to another
    cluster would lower the total is moved at once, or only the best one when
    moving all together does not help.  The total falls with every step, so
    the search ends by itself.  Every pass reads the standardised points, which
    are materialised once in the checkpoint folder; the driver holds only k
    centroids.
    """
    checkpoint_root(points.sparkSession)
    points = points.checkpoint()
    n = points.count()
    if n == 0:
        return points.sparkSession.createDataFrame([], "id_municipio string, cluster bigint, distancia double")
    k = min(k, n)
    cents = _fitted_centroids(points, k)
    while True:
        assigned = _assign(points, cents)
        new, sizes = _centroids(assigned, k)
        if 0 in sizes:
            # Re-seed an empty cluster with the point farthest from its centroid.
            far = assigned.orderBy(F.col("d2").desc(), "id_municipio").first()
            if not far["d2"] > 0:
                # Every point sits on a centroid: fewer distinct profiles than
                # clusters, so no split can fill the empty ones.
                break
            new[sizes.index(0)] = tuple(far[c] for c in PROFILE_FEATURES)
            cents = [c if c is not None else old for c, old in zip(new, cents)]
            continue
        moved = max(abs(a - b) for c0, c1 in zip(cents, new) for a, b in zip(c0, c1))
        cents = new
        if moved > tol:
            continue
        better = _improved(points, cents, sizes)
        if better is None:
            break
        cents = better
    final = _assign(points, cents)
    return final.select("id_municipio", F.col("cluster").cast("bigint"), F.sqrt("d2").alias("distancia"))


def _total(points: DataFrame, cents) -> float:
    return _assign(points, cents).agg(F.sum("d2")).first()[0]


def _improved(points: DataFrame, cents, sizes) -> list | None:
    """Centroids after improving moves, or None when no move of one point to
    another cluster lowers the total."""
    size = F.array(*[F.lit(float(n)) for n in sizes])
    own_n = size[F.col("cluster")]
    removal = F.when(own_n > 1, own_n / (own_n - 1) * F.col("d2")).otherwise(F.lit(0.0))
    deltas = F.transform(F.col("__d"), lambda d, j: F.when(j == F.col("cluster"), F.lit(float("inf")))
                         .otherwise(size[j] / (size[j] + 1) * d - F.col("__removal")))
    with_m = _assign(points, cents).select("*", removal.alias("__removal"))
    best = with_m.select("*", _nearest(deltas).alias("__best"))
    ranked = best.select("*", F.col("__best.v").alias("delta"), F.col("__best.i").alias("to"))
    improves = F.col("delta") < F.lit(-1e-12) * (F.lit(1.0) + F.col("d2"))
    row = ranked.where(improves).orderBy("delta", "id_municipio").first()
    if row is None:
        return None
    together, _ = _centroids(ranked.withColumn("cluster", F.when(improves, F.col("to")).otherwise(F.col("cluster"))),
                             len(cents))
    if None not in together and _total(points, together) < _total(points, cents) + row["delta"]:
        return together
    a, b = row["cluster"], row["to"]
    x = [row[c] for c in PROFILE_FEATURES]
    na, nb = sizes[a], sizes[b]
    new = list(cents)
    new[a] = tuple((ca * na - xi) / (na - 1) for ca, xi in zip(cents[a], x))
    new[b] = tuple((cb * nb + xi) / (nb + 1) for cb, xi in zip(cents[b], x))
    return new


def cluster_municipality_profiles(ind: DataFrame, students: DataFrame,
                                  k: int = PROFILE_CLUSTERS) -> DataFrame:
    """Five profiles of literacy rate, mean score and weighted share."""
    return kmeans_profiles(standardise(municipality_features(ind, students)), k)


# --------------------------------------------------------------- targets

def dated_targets(targets: DataFrame) -> DataFrame:
    """Smallest target per municipality, case-folded network, target year and
    vintage, with the vintage that replaced it (NULL for the newest)."""
    usable = targets.where(F.col("ano_base").isNotNull() & F.col("meta_taxa").isNotNull() & ~F.isnan("meta_taxa"))
    keys = [F.col("id_municipio").alias("__t_id"), F.lower("rede").alias("__t_rede"),
            F.col("ano_meta").alias("__t_ano"), F.col("ano_base").alias("__t_base")]
    smallest = usable.groupBy(*keys).agg(F.min("meta_taxa").alias("meta"))
    later = Window.partitionBy("__t_id", "__t_rede", "__t_ano").orderBy("__t_base")
    return smallest.withColumn("__t_next", F.lead("__t_base").over(later))


def with_target(df: DataFrame, targets: DataFrame, year: Column, known_in: Column | None = None,
                how: str = "inner") -> DataFrame:
    """Add ``meta``, the target for ``year`` as it stood in the year
    ``known_in``, or as last reported when that is not given."""
    in_force = (F.col("__t_next").isNull() if known_in is None else
                (F.col("__t_base") <= known_in) & (F.col("__t_next").isNull() | (F.col("__t_next") > known_in)))
    match = ((F.col("id_municipio") == F.col("__t_id")) & (F.lower("rede") == F.col("__t_rede"))
             & (year == F.col("__t_ano")) & in_force)
    return df.join(dated_targets(targets), match, how).select(*df.columns, "meta")


# -------------------------------------------------------------- forecast

def _history_features(ind: DataFrame, students: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per (municipality, grade, network, year): the year's rate,
    the previous reported rate and gap in years, the year's microdata share
    and mean score for that network, and the region."""
    points = yearly_rates(ind)
    w = Window.partitionBy("id_municipio", "serie", "rede").orderBy("ano")
    hist = points.select("*", F.lag("taxa").over(w).alias("taxa_anterior"),
                         F.lag("ano").over(w).alias("ano_anterior"),
                         F.lead("taxa").over(w).alias("taxa_seguinte"),
                         F.lead("ano").over(w).alias("ano_seguinte"))
    parts = (students.where(F.col("proficiencia").isNotNull() & ~F.isnan("proficiencia"))
             .groupBy("ano", "id_municipio", "rede").agg(*weighted_share_parts()))
    _, mean, share = finish_weighted_share()
    micro = parts.select("ano", "id_municipio", "rede", mean.alias("media_microdados"),
                         share.alias("pct_microdados"))
    region = dim.groupBy("id_municipio").agg(F.min("nome_regiao").alias("nome_regiao"))
    return (hist.join(micro, ["ano", "id_municipio", "rede"], "left")
            .join(region, "id_municipio", "left"))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder: fitting and scoring
    read it several times, and a lost executor then costs a reread."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _materialised_features(ind: DataFrame, students: DataFrame, dim: DataFrame) -> DataFrame:
    return _stored(_prepared(_history_features(ind, students, dim)))


def _prepared(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.coalesce("taxa_anterior", "taxa").alias("f_prev"),
        F.coalesce(F.col("taxa") - F.col("taxa_anterior"), F.lit(0.0)).alias("f_delta"),
        F.coalesce("pct_microdados", "taxa").alias("f_micro"),
        F.coalesce(F.col("media_microdados") - F.lit(743.0), F.lit(0.0)).alias("f_score"),
        F.coalesce("nome_regiao", F.lit("desconhecida")).alias("f_region"),
    )


def _regression_pipeline(label: str):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression
    return Pipeline(stages=[
        StringIndexer(inputCol="f_region", outputCol="f_region_i", handleInvalid="keep"),
        OneHotEncoder(inputCols=["f_region_i"], outputCols=["f_region_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["taxa", "f_prev", "f_delta", "f_micro", "f_score", "f_goal", "f_region_v"],
                        outputCol="features"),
        LinearRegression(featuresCol="features", labelCol=label, regParam=0.01, elasticNetParam=0.0),
    ])


def forecast_municipal_rate(ind: DataFrame, students: DataFrame, dim: DataFrame,
                            targets: DataFrame | None = None) -> DataFrame:
    """Next-cycle rate per municipality, grade and network.

    A linear model learns the next reported rate from the current rate, the
    previous one, the microdata share and mean score of the same year and
    network, the next year's target as known then (the current rate where there
    is none) and the region, over every consecutive pair of reported years;
    it is then applied to each key's latest year.  Keys whose history holds
    no pair still get a forecast from the shared model.
    """
    feats = _prepared(_history_features(ind, students, dim))
    if targets is None:
        feats = feats.withColumn("f_goal", F.col("taxa"))
    else:
        feats = (with_target(feats, targets, F.col("ano") + 1, known_in=F.col("ano"), how="left")
                 .withColumn("f_goal", F.coalesce("meta", "taxa")))
    feats = _stored(feats)
    train = feats.where(F.col("taxa_seguinte").isNotNull())
    latest = feats.where(F.col("ano_seguinte").isNull())
    if train.isEmpty():
        return latest.select("id_municipio", "serie", "rede", F.col("ano").alias("ano_base"),
                             (F.col("ano") + 1).alias("ano_previsto"), F.col("taxa").alias("taxa_atual"),
                             F.col("taxa").alias("taxa_prevista"))
    model = _regression_pipeline("taxa_seguinte").fit(train)
    scored = model.transform(latest)
    step = train.agg(F.expr("percentile_approx(ano_seguinte - ano, 0.5)")).first()[0] or 1
    return scored.select("id_municipio", "serie", "rede", F.col("ano").alias("ano_base"),
                         (F.col("ano") + F.lit(int(step))).cast("bigint").alias("ano_previsto"),
                         F.col("taxa").alias("taxa_atual"),
                         F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(100.0)).alias("taxa_prevista"))


# ------------------------------------------------------------------ risk

RISK_BANDS = ((0.66, "alto"), (0.33, "medio"))


def _risk_features(df: DataFrame, goal_year: Column) -> DataFrame:
    """Gain a year needed from the known rate to reach the target in time."""
    return df.withColumn("f_pace", (F.col("meta") - F.col("taxa")) / (goal_year - F.col("ano")))


def past_outcomes(feats: DataFrame, targets: DataFrame) -> DataFrame:
    """Labelled examples: each reported year of a municipality, grade and
    network paired with each later reported year that had a target.

    All features are known in the earlier year, the target included; only
    ``label`` (1 when the target was missed) comes from the later year
    ``ano_alvo``.
    """
    later = feats.select(F.col("id_municipio").alias("__l_id"), F.col("serie").alias("__l_serie"),
                         F.col("rede").alias("__l_rede"), F.col("ano").alias("ano_alvo"),
                         F.col("taxa").alias("taxa_alvo"))
    pairs = feats.join(later, (F.col("id_municipio") == F.col("__l_id")) & F.col("serie").eqNullSafe(F.col("__l_serie"))
                       & (F.col("rede") == F.col("__l_rede")) & (F.col("ano_alvo") > F.col("ano")))
    aimed = with_target(pairs, targets, F.col("ano_alvo"), known_in=F.col("ano"))
    return _risk_features(aimed, F.col("ano_alvo")).withColumn(
        "label", F.when(F.col("taxa_alvo") >= F.col("meta"), 0.0).otherwise(1.0)).select(
        *feats.columns, "ano_alvo", "meta", "f_pace", "label")


def risk_scores(outcomes: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the probability of a missed target, learned from past
    outcomes; where all of those ended alike, their share of misses."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array
    seen = outcomes.agg(F.min("label"), F.max("label")).first()
    if seen[0] == seen[1]:
        return rows.withColumn("probabilidade_nao_atingir", F.lit(0.5 if seen[0] is None else seen[0]))
    model = Pipeline(stages=[
        StringIndexer(inputCol="f_region", outputCol="f_region_i", handleInvalid="keep"),
        OneHotEncoder(inputCols=["f_region_i"], outputCols=["f_region_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["f_pace", "taxa", "f_delta", "f_micro", "f_region_v"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ]).fit(outcomes)
    return model.transform(rows).withColumn("probabilidade_nao_atingir", vector_to_array("probability")[1])


def risk_of_missing_2030_target(ind: DataFrame, students: DataFrame, dim: DataFrame,
                                targets: DataFrame, year: int = 2030) -> DataFrame:
    """Probability that each municipality, grade and network misses its
    2030 target.

    A logistic model learns from pairs of reported years whether the yearly
    gain that a target asked for was reached (see ``past_outcomes``).  It is
    then applied to the latest year and the 2030 target.  Using the gain a
    year keeps the long way to 2030 on the scale of the shorter past ones.
    """
    feats = _materialised_features(ind, students, dim)
    latest = with_target(feats.where(F.col("ano_seguinte").isNull() & (F.col("ano") < year)), targets, F.lit(year))
    scored = risk_scores(_stored(past_outcomes(feats, targets)), _risk_features(latest, F.lit(year)))
    band = F.lit("baixo")
    for cut, name in reversed(RISK_BANDS):
        band = F.when(F.col("probabilidade_nao_atingir") >= cut, F.lit(name)).otherwise(band)
    return scored.select("id_municipio", "serie", "rede", F.col("ano").alias("ano_base"),
                         F.col("taxa").alias("taxa_atual"), F.col("meta").alias("meta_2030"),
                         "probabilidade_nao_atingir", band.alias("risco"))
