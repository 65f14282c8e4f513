"""Survival predictions: two rule baselines and a trained classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.passengers import normalized_sex
from tidewater.operators.passengers import distinct_passengers
from tidewater.operators.passengers import title as name_title

# Titles that carry most of the signal in a passenger name ("Surname, Title. Given").
COMMON_TITLES = ["Mr", "Mrs", "Miss", "Master", "Dr", "Rev"]
PORTS = ["C", "Q", "S"]


def gender_rule() -> Column:
    """1 for female passengers (sex trimmed and lower-cased), else 0."""
    return F.when(normalized_sex("Sex") == "female", 1).otherwise(0).cast("int")


def gender_class_rule() -> Column:
    """1 for female passengers unless third class with a fare of 20 or more;
    a null class or fare does not trigger the exception."""
    exception = F.coalesce((F.col("Pclass") == 3) & (F.col("Fare") >= 20), F.lit(False))
    return F.when((normalized_sex("Sex") == "female") & ~exception, 1).otherwise(0).cast("int")


def gender_baseline(df: DataFrame) -> DataFrame:
    return distinct_passengers(df, ["Sex"]).select("PassengerId", gender_rule().alias("Survived"))


def gender_class_baseline(df: DataFrame) -> DataFrame:
    return (distinct_passengers(df, ["Sex", "Pclass", "Fare"])
            .select("PassengerId", gender_class_rule().alias("Survived")))


def baseline_accuracy(df: DataFrame) -> DataFrame:
    """Accuracy of both rules on labeled passengers, scored in one pass."""
    labeled = (distinct_passengers(df, ["Sex", "Pclass", "Fare", "Survived"])
               .where(F.col("Survived").isNotNull()))
    scored = labeled.agg(
        F.count("*").alias("n"),
        F.count_if(gender_rule() == F.col("Survived")).alias("g"),
        F.count_if(gender_class_rule() == F.col("Survived")).alias("gc"))
    rows = scored.select(F.inline(F.array(
        F.struct(F.lit("gender").alias("model"), F.col("n").alias("n_labeled"),
                 F.col("g").alias("n_correct")),
        F.struct(F.lit("gender_class").alias("model"), F.col("n").alias("n_labeled"),
                 F.col("gc").alias("n_correct")))))
    return rows.withColumn("accuracy",
                           F.try_divide(F.col("n_correct"), F.col("n_labeled")).cast("double"))


def passenger_features(df: DataFrame) -> DataFrame:
    """Numeric model features built with column expressions; nulls and dirty
    values map to explicit indicator features instead of failing."""
    sex = normalized_sex("Sex")
    title = name_title("Name")
    port = F.upper(F.trim(F.col("Embarked")))
    feats = {
        "f_female": (sex == "female"), "f_male": (sex == "male"),
        "f_class": F.coalesce(F.col("Pclass"), F.lit(3)),
        "f_class_missing": F.col("Pclass").isNull(),
        "f_age": F.coalesce(F.col("Age"), F.lit(-1.0)),
        "f_age_missing": F.col("Age").isNull(),
        "f_sibsp": F.coalesce(F.col("SibSp"), F.lit(0)),
        "f_parch": F.coalesce(F.col("Parch"), F.lit(0)),
        "f_fare": F.coalesce(F.col("Fare"), F.lit(-1.0)),
        "f_cabin": F.col("Cabin").isNotNull(),
        "f_name_len": F.length("Name"),
    }
    for t in COMMON_TITLES:
        feats[f"f_title_{t.lower()}"] = (title == t)
    for p in PORTS:
        feats[f"f_port_{p.lower()}"] = (port == p)
    cols = [F.coalesce(c.cast("double"), F.lit(0.0)).alias(n) for n, c in feats.items()]
    return df.select("*", *cols)


def feature_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("f_")]


def survival_model(df: DataFrame, holdout_modulus: int = 5, seed: int = 7,
                   num_trees: int = 60, max_depth: int = 8):
    """Fit a random forest on labeled passengers outside the holdout (labeled
    passengers whose id is divisible by ``holdout_modulus``).

    A forest grows all its trees level by level, one pass over the training
    data per level, so training cost grows with the depth rather than with
    the number of trees; a fixed ``seed`` makes predictions repeatable.

    Returns ``(predictions, metrics)``: predictions (``PassengerId``,
    ``holdout``, ``prediction``) for unlabeled and holdout passengers, and a
    one-row DataFrame with the holdout accuracy of the model and of the
    gender-and-class rule.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    people = passenger_features(distinct_passengers(df))
    labeled = F.col("Survived").isNotNull()
    in_holdout = labeled & (F.pmod(F.col("PassengerId"), F.lit(holdout_modulus)) == 0)
    people = people.withColumn("holdout", in_holdout)
    # Bootstrap samples depend on each partition's rows and their order, so
    # both are fixed by id for repeatable models.
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    train = (people.where(labeled & ~F.col("holdout"))
                   .withColumn("label", F.col("Survived").cast("double"))
                   .repartition(n_parts, "PassengerId").sortWithinPartitions("PassengerId"))
    names = feature_names(people)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees,
                               maxDepth=max_depth, seed=seed),
    ])
    model = pipeline.fit(train)
    scored = model.transform(people.where(~labeled | F.col("holdout")))
    predictions = scored.select("PassengerId", "holdout",
                                F.col("prediction").cast("int").alias("prediction"),
                                "Survived", gender_class_rule().alias("_baseline"))
    held = predictions.where(F.col("holdout"))
    metrics = held.agg(
        F.count("*").alias("n_holdout"),
        F.avg((F.col("prediction") == F.col("Survived")).cast("double")).alias("model_accuracy"),
        F.avg((F.col("_baseline") == F.col("Survived")).cast("double")).alias("baseline_accuracy"))
    return predictions.select("PassengerId", "holdout", "prediction"), metrics
