"""Sector model inputs, risk scores, sub-scores and the boosted trees.

Four models score the cohort: trading venues (EX), online lending (P2P, one
row per platform), private funds (PE), and the general model (NF) for
emerging finance, guarantee and micro-loan companies. The weight table names
each model's inputs by the job that computes them, with their dimension.

Scoring follows the published method:

1. z-score every input within the model (sample deviation; a constant input
   becomes 0). The statistics are one row per model and are broadcast.
2. p = logistic(w·z + b).
3. Exact k-th largest cut-offs of p (top fraction and median) from a
   histogram of rounded probabilities, then the piecewise calibration to
   0-100.
4. Sub-scores per dimension, 100·logistic(w_g·z_g), over the inputs of each.

The general model (NF) is an ensemble: its linear score is the mean of
100·p^0.2 over the members, its sub-scores use the members' mean weights, and
it is blended with a boosted-tree score. The trees learn from past outcomes
and from features as they stood on the date of those ratings.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import round_half_up
from kestrel.operators.record import GROWTH_INPUTS
from kestrel.session import write_stage

# Sector of each model (the general model covers three sectors).
MODEL_SECTORS = {
    "EX": ["交易场所"],
    "P2P": ["网络借贷"],
    "PE": ["私募基金"],
    "NF": ["新兴金融", "融资担保", "小额贷款"],
}

# Sector blocks of the model inputs.
SECTOR_INPUTS = [f"ex_{i}" for i in range(1, 5)] + [f"p2p_{i}" for i in range(1, 21)] + [f"pe_{i}" for i in range(1, 15)]

# Feature group of the record that holds each job's fields.
INPUT_GROUPS = {
    "shareholder_mix": 1, "capital_risk": 2, "backer_discount": 3, "web_presence": 5, "registry_churn": 6,
    "hiring_mix": 7, "company_age": 8, "control_concentration": 15, "expansion_path": 16,
    "investment_balance": 17, "structure_depth": 19, "risky_scope_exposure": 20, "address_concentration": 21,
    "affiliated_names": 22, "blacklist_exposure": 23, "incorporation_burst": 24, "branch_burst": 25,
}
EXPOSURE_GROUPS = {"litigation": 10, "penalty": 11, "enforcement": 12, "abnormal": 13, "regulator": 14}
ACTIVITY_GROUPS = {"k": 4, "n": 9, "d": 18}

# Calibration of the sector models: fraction of companies above the top
# cut-off, and the steepness K of the lower branch.
CALIBRATION = {"EX": (0.20, 100.0), "P2P": (0.12, 500.0), "PE": (0.05, 3000.0)}

DIMENSIONS = ["sector", "strength", "behaviour", "credit", "static_network", "dynamic_network"]

# The general model is an ensemble of logistic models: its score is the mean
# of 100·p^0.2 over the members, and its sub-scores use the members' mean
# weights with one exponent per dimension.
ENSEMBLE_MEMBERS = {"NF": 10}
ENSEMBLE_EXPONENT = 0.2
ENSEMBLE_SUBSCORE_EXPONENTS = {"strength": 0.8, "behaviour": 0.5, "credit": 0.4,
                               "static_network": 0.5, "dynamic_network": 0.8}

# Boosted-tree inputs of the general model: unscaled record and growth
# values (78), grouped by feature group.
TREE_INPUTS = (
    [f"f1_{c}" for c in ["n", "r_3", "r_4", "r_i", "w", "x", "y", "z"]]
    + [f"f15_{c}" for c in ["x_1", "x_2", "y_1", "y_2"]]
    + [f"f16_{p}_{d}" for p in "vwxy" for d in (1, 2, 3)]
    + ["f17_x", "f17_y", "f18_d"]
    + [f"f19_x_{d}" for d in (1, 2, 3)]
    + ["f2_x", "f2_x_1", "f2_y"]
    + [f"f20_{p}_{d}" for p in "xyz" for d in (1, 2, 3)]
    + ["f22_d", "f24_w"] + [f"f24_x_{d}" for d in range(4)]
    + ["f4_k_1", "f4_k_2", "f5_c_i", "f5_p_i"]
    + [f"f6_c_{i}" for i in range(1, 6)]
    + ["f7_e"] + [f"f7_e_{i}" for i in range(1, 7)]
    + ["f8_t_1", "f8_t_2", "f8_t_3", "f9_n_1", "f9_n_2"]
    + GROWTH_INPUTS
)

LABEL = "label"


def input_column(term: str) -> str:
    """Column of the model-input table for an input named as `job_field`, e.g. `hiring_mix_z`."""
    if term in SECTOR_INPUTS:
        return term
    if term.startswith("growth_"):
        return f"g_{term.removeprefix('growth_')}"
    if term.startswith("hop_evidence_"):
        counter, field, hop = term.removeprefix("hop_evidence_").rsplit("_", 2)
        return f"{counter}_{hop}" + ("_c" if field == "companies" else "")
    if term.startswith("exposure_scores_"):
        return f"f{EXPOSURE_GROUPS[term.removeprefix('exposure_scores_')]}_z"
    if term.startswith("own_activity_counts_"):
        field = term.removeprefix("own_activity_counts_")
        return f"f{ACTIVITY_GROUPS[field[0]]}_{field}"
    job = next(job for job in INPUT_GROUPS if term.startswith(f"{job}_"))
    return f"f{INPUT_GROUPS[job]}_{term.removeprefix(job + '_')}"


@dataclass(frozen=True)
class LinearModel:
    """Inputs of a model with their dimensions, and per member the weights in that order and the intercept."""

    dimensions: dict[str, str]
    members: list[tuple[list[float], float]]


def read_weights(table: DataFrame) -> dict[str, LinearModel]:
    """The scoring models of a weight table, which has a fixed few hundred rows."""
    weights: dict[str, dict[int, dict[str, float]]] = {}
    dimensions: dict[str, dict[str, str]] = {}
    for row in sorted(table.collect(), key=lambda row: row["weight_key"]):
        weights.setdefault(row["model"], {}).setdefault(row["member"], {})[row["term"]] = row["weight"]
        if row["term"] != "intercept":
            dimensions.setdefault(row["model"], {})[row["term"]] = row["dimension"]
    return {model: LinearModel(dimensions[model], [([member.get(term, 0.0) for term in dimensions[model]], member.get("intercept", 0.0))
                                                   for _, member in sorted(members.items())])
            for model, members in weights.items()}


def with_members(models: dict[str, LinearModel], members: dict[str, list[tuple[list[float], float]]]) -> dict[str, LinearModel]:
    """The models with other weights for the same inputs."""
    return {name: replace(model, members=members.get(name, model.members)) for name, model in models.items()}


# Model-input tables ----------------------------------------------------------------

def _first_per_company(df: DataFrame, cols: list[str], keys: tuple[str, ...] = ("company_id",)) -> DataFrame:
    """One row per key: the smallest record id's values."""
    return (df.where(F.col("company_id").isNotNull())
            .groupBy(*keys).agg(F.min_by(F.struct(*cols), "record_id").alias("r"))
            .select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols]))


def platform_inputs(metric_feats: DataFrame, metrics: DataFrame, safeguards: DataFrame,
                    directory: DataFrame) -> DataFrame:
    """``company_id, platform_name, platform_state, p2p_1..p2p_20`` per platform.

    The metrics feed's company id is used when present, else the id the
    directory gives the same (platform, company name) pair.
    """
    dir_ids = (directory.select(F.trim("platform_name").alias("platform_name"),
                                F.trim("company_name").alias("company_name"),
                                F.nullif(F.trim("company_id"), F.lit("")).alias("dir_id"))
               .where(F.col("dir_id").isNotNull())
               .groupBy("platform_name", "company_name").agg(F.min("dir_id").alias("dir_id")))
    ids = metrics.select("record_id", F.nullif(F.trim("company_id"), F.lit("")).alias("m_id"),
                         F.trim("platform_state").alias("platform_state")).dropDuplicates(["record_id"])
    m = (metric_feats.join(ids, "record_id", "left")
         .join(dir_ids, ["platform_name", "company_name"], "left")
         .withColumn("company_id", F.coalesce("m_id", "dir_id")))
    feats = [f"p2p_{i}" for i in range(1, 18)]
    per_platform = _first_per_company(m, ["platform_state", *feats], ("company_id", "platform_name"))
    guards = _first_per_company(safeguards, ["p2p_18", "p2p_19", "p2p_20"],
                                ("company_id", "platform_name"))
    return per_platform.join(guards, ["company_id", "platform_name"], "full")


def sector_feature_tables(cohort: DataFrame, record: DataFrame, growth: DataFrame, hops: DataFrame,
                          exchange: DataFrame, platforms: DataFrame, funds: DataFrame) -> DataFrame:
    """One model-input row per company (per platform for P2P), all models stacked.

    Columns: ``model, company_id, company_name, sector, platform_name`` and
    every input of every model, 0 where a block is missing or belongs to
    another model. ``hops`` holds the evidence per hop as columns. EX, P2P and PE keep every cohort company of their sector;
    NF keeps those that have a static record.
    """
    rec = record.withColumnRenamed("ego", "company_id")
    grw = growth.withColumnRenamed("ego", "company_id")
    hop = hops.withColumnRenamed("ego", "company_id")
    wanted = SECTOR_INPUTS + [c for c in [*rec.columns, *grw.columns, *hop.columns] if c != "company_id"]
    parts = []
    for model, sectors in MODEL_SECTORS.items():
        base = cohort.where(F.col("sector").isin(sectors)).select("company_id", "company_name", "sector")
        if model == "EX":
            base = base.join(exchange.withColumn("in_feed", F.lit(True)), "company_id", "left")
        elif model == "P2P":
            base = base.join(platforms.withColumn("in_feed", F.lit(True)), "company_id", "left")
        elif model == "PE":
            base = base.join(funds.withColumn("in_feed", F.lit(True)), "company_id", "left")
        how = "inner" if model == "NF" else "left"
        t = base.join(rec, "company_id", how).join(grw, "company_id", "left").join(hop, "company_id", "left")
        cols = [F.lit(model).alias("model"), "company_id", "company_name", "sector",
                (F.coalesce(F.col("platform_name"), F.lit("--")) if model == "P2P" else F.lit("--"))
                .alias("platform_name"),
                (F.col("platform_state") if model == "P2P" else F.lit(None).cast("string"))
                .alias("platform_state"),
                (F.coalesce("in_feed", F.lit(False)) if model != "NF" else F.lit(False)).alias("in_feed")]
        for c in wanted:
            value = F.coalesce(F.col(c), F.lit(0)).cast("double") if c in t.columns else F.lit(0.0)
            cols.append(value.alias(c))
        parts.append(t.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Standardising and fitting -------------------------------------------------------------

def standardize_by_model(table: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``z_{c}`` for each input: z-score within the row's model.

    The statistics are one row per model (a handful), broadcast to the rows.
    """
    values = table.select("model", F.posexplode(F.array(*[F.col(c).cast("double") for c in cols])).alias("place", "value"))
    stats = (values.groupBy("model", "place").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("spread"))
             .groupBy("model").agg(F.sort_array(F.collect_list(F.struct("place", "mean", "spread"))).alias("stats")))
    j = table.join(F.broadcast(stats), "model")
    z = []
    for place, c in enumerate(cols):
        own = F.col("stats")[place]
        z.append(F.when(F.coalesce(own["spread"], F.lit(0.0)) == 0, F.lit(0.0)).otherwise((F.col(c) - own["mean"]) / own["spread"])
                 .alias(f"z_{c}"))
    return j.select(*table.columns, *z)


def _dot(weights: list[float], inputs: Column) -> Column:
    """Weighted sum of an array of inputs."""
    products = F.zip_with(inputs, F.array(*[F.lit(float(w)) for w in weights]), lambda x, w: x * w)
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def sigmoid(x: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-x))


# Exact cut-offs and calibration -----------------------------------------------------

PROBABILITY_DIGITS = 6


def kth_largest_by_group(values: DataFrame, group: str, value: str,
                         fractions: dict[str, Column]) -> DataFrame:
    """Per group, the exact k-th largest value for each fraction f, k = max(floor(n·f), 1).

    A fraction may depend on the group (a column expression over ``group``).

    Values are first reduced to a (group, value) histogram; the running count
    is a window per group over distinct values, whose number the rounding of
    the values bounds, never over company rows.
    """
    hist = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("c"))
    w = (Window.partitionBy(group).orderBy(F.col(value).desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = Window.partitionBy(group)
    cum = hist.withColumn("upto", F.sum("c").over(w)).withColumn("n", F.sum("c").over(total))
    aggs = []
    for name, f in fractions.items():
        k = F.greatest(F.floor(F.col("n") * f), F.lit(1))
        aggs.append(F.max(F.when(F.col("upto") >= k, F.col(value))).alias(name))
    return cum.groupBy(group).agg(*aggs)


def calibrate(p: Column, q1: Column, q2: Column, k: Column) -> Column:
    """Probability to a 0-100 score, piecewise around the top and median cut-offs."""
    sp, s1, s2 = sigmoid(p), sigmoid(q1), sigmoid(q2)
    upper = 50 + 40 * (sp - s1) / (0.75 - s1)
    middle = F.when(s1 == s2, F.lit(30.0)).otherwise(30 + 20 * (sp - s2) / (s1 - s2))
    lower = 30 * sigmoid(k * p) / sigmoid(k * q2)
    s = F.when(p >= q1, upper).when(p >= q2, middle).otherwise(lower)
    stretch_top = 90 - 100 * (1 / (1 + math.exp(-1)))
    return (F.when((s > 50) & (s <= 51), 100 * sigmoid(s - 50))
            .when((s > 51) & (s <= 90), 51 + stretch_top * s / 39)
            .otherwise(s))


def score_models(table: DataFrame, models: dict[str, LinearModel]) -> DataFrame:
    """Risk score (0-100, 1 decimal) and the dimension sub-scores for every row of ``table``."""
    columns = {term: input_column(term) for model in models.values() for term in model.dimensions}
    inputs = F.lit(None).cast("array<double>")
    for model, linear in models.items():
        inputs = F.when(F.col("model") == model, F.array(*[F.col(f"z_{columns[term]}") for term in linear.dimensions])).otherwise(inputs)
    # Written once and as arrays: inlined into every member's sum, the inputs would make expressions too large to compile.
    z = write_stage(standardize_by_model(table, sorted(set(columns.values()))).select(
        "model", "company_id", "company_name", "sector", "platform_name", "platform_state", inputs.alias("inputs")))
    prob = F.lit(None).cast("double")
    ensemble = F.lit(None).cast("double")
    subs = {d: F.lit(None).cast("double") for d in DIMENSIONS}
    for model, linear in models.items():
        is_model, n_members = F.col("model") == model, len(linear.members)
        mean_w = [sum(w[i] for w, _ in linear.members) / n_members for i in range(len(linear.dimensions))]
        mean_b = sum(b for _, b in linear.members) / n_members
        member_p = [sigmoid(_dot(w, F.col("inputs")) + b) for w, b in linear.members]
        prob = F.when(is_model, sum(member_p, F.lit(0.0)) / n_members).otherwise(prob)
        if model in ENSEMBLE_MEMBERS:
            score = sum((100 * F.pow(p, ENSEMBLE_EXPONENT) for p in member_p), F.lit(0.0)) / n_members
            ensemble = F.when(is_model, score).otherwise(ensemble)
        for dim in DIMENSIONS:
            size = list(linear.dimensions.values()).count(dim)
            if not size:
                continue
            lin = _dot([w if dimension == dim else 0.0 for w, dimension in zip(mean_w, linear.dimensions.values())], F.col("inputs"))
            if model in ENSEMBLE_MEMBERS:
                g = F.pow(sigmoid(lin + mean_b * size / len(mean_w)), ENSEMBLE_SUBSCORE_EXPONENTS[dim])
            else:
                g = sigmoid(lin)
            subs[dim] = F.when(is_model, round_half_up(100 * g, 1)).otherwise(subs[dim])
    scored = z.select("model", "company_id", "company_name", "sector", "platform_name",
                      "platform_state",
                      round_half_up(prob, PROBABILITY_DIGITS).alias("probability"),
                      ensemble.alias("ensemble_score"),
                      *[c.alias(f"{d}_score") for d, c in subs.items()])
    top = F.lit(None).cast("double")
    steep = F.lit(None).cast("double")
    for model, (f, k) in CALIBRATION.items():
        top = F.when(F.col("model") == model, F.lit(f)).otherwise(top)
        steep = F.when(F.col("model") == model, F.lit(k)).otherwise(steep)
    calibrated = scored.where(F.col("ensemble_score").isNull())
    cuts = kth_largest_by_group(calibrated, "model", "probability", {"q1": top, "q2": F.lit(0.5)})
    out = scored.join(F.broadcast(cuts), "model", "left")
    score = F.coalesce(F.col("ensemble_score"),
                       calibrate(F.col("probability"), F.col("q1"), F.col("q2"), steep))
    return out.select("model", "company_id", "company_name", "sector", "platform_name",
                      "platform_state", "probability",
                      F.least(F.greatest(round_half_up(score, 1), F.lit(0.0)), F.lit(100.0))
                      .alias("risk_score"),
                      *[f"{d}_score" for d in DIMENSIONS])


# Boosted trees ---------------------------------------------------------------------

def tree_training_rows(record: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Tree inputs of a past feature record with what followed (company_id, distress).

    The record must be of the date of the outcomes' ratings. Inputs that it
    lacks count as 0, such as growth where no older archive exists.
    """
    values = [(F.coalesce(F.col(c), F.lit(0)) if c in record.columns else F.lit(0)).cast("double").alias(c) for c in TREE_INPUTS]
    labels = outcomes.select(F.col("company_id").alias("ego"), F.col("distress").cast("double").alias(LABEL))
    return record.join(labels, "ego").select(*values, LABEL)


def tree_risk_score(table: DataFrame, training: DataFrame, seed: int = 11, max_iter: int = 30) -> DataFrame:
    """General-model rows scored ``100·P(distress)^0.2`` by gradient-boosted trees
    on the 78 unscaled inputs; a single-class training set gives NULL scores."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    nf = table.where(F.col("model") == "NF")
    assembler = VectorAssembler(inputCols=TREE_INPUTS, outputCol="features")
    # Every level of every tree runs a task for each partition, and each task reports to the driver.
    # Read from files, the rows have as many partitions as their size asks for, not one per shuffle partition.
    train = assembler.transform(write_stage(training)).select("features", LABEL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if train.select(F.count_distinct(LABEL)).first()[0] < 2:
            return nf.select("company_id", F.lit(None).cast("double").alias("probability"),
                             F.lit(None).cast("double").alias("tree_score"))
        model = GBTClassifier(featuresCol="features", labelCol=LABEL, maxIter=max_iter, maxDepth=3,
                              seed=seed).fit(train)
    finally:
        train.unpersist()
    p = vector_to_array(F.col("probability")).getItem(1)
    return model.transform(assembler.transform(nf)).select(
        "company_id", p.alias("probability"),
        round_half_up(100 * F.pow(p, 0.2), 1).alias("tree_score"))


def blend_scores(linear: DataFrame, trees: DataFrame) -> DataFrame:
    """General model total: (0.885·trees + 0.862·linear)/1.747, the linear score
    alone where no tree score exists."""
    t = trees.select("company_id", "tree_score")
    j = linear.join(t, "company_id", "left")
    blended = F.when(F.col("tree_score").isNull(), F.col("risk_score")).otherwise(
        round_half_up((0.885 * F.col("tree_score") + 0.862 * F.col("risk_score")) / 1.747, 1))
    return j.withColumn("risk_score", F.when(F.col("model") == "NF", blended)
                        .otherwise(F.col("risk_score"))).drop("tree_score")
