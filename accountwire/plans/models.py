"""Models that impute missing values in the extracts. Each also scores a holdout set."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwire.functions.text import normalize_code, normalize_text
from accountwire.functions.times import utc_date
from accountwire.operators.latest import drop_null_keys
from accountwire.plans.contracts import RELATION_KEY, current_accounts
from accountwire.schemas import COUNTRIES, SOURCE_SYSTEMS, TAX_ID_TYPES
from accountwire.storage import materialize

TRAINING = "training"

# Older start dates are placeholders such as 1970-01-01.
_MAX_AGE = 40
_MAX_PARTIES = 4
_NUM_HASH_FEATURES = 2**18


def _assign_split(is_labelled: Column, is_holdout: Column) -> Column:
    labelled_split = F.when(is_holdout, "holdout").otherwise(TRAINING)
    return F.when(is_labelled, labelled_split).otherwise("unlabelled")


def _account_features() -> Column:
    """Build a few low-cardinality features, so the number of distinct vectors stays bounded."""
    age = F.year("load_date") - F.year(utc_date("account_start_date"))
    valid_age = F.when(age.between(0, _MAX_AGE), age)
    party_count = F.least(F.coalesce("party_count", F.lit(0)), F.lit(_MAX_PARTIES))
    source = normalize_code("source_sys")
    tax_id_type = normalize_code("tax_id_type")
    features = [
        valid_age,
        valid_age.isNull(),
        F.isnull("legal_title_2"),
        *(source == code for code in SOURCE_SYSTEMS),
        *(tax_id_type == code for code in TAX_ID_TYPES),
        *(party_count == count for count in range(_MAX_PARTIES)),
    ]
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )


def predict_inactive(accounts: DataFrame, relations: DataFrame) -> DataFrame:
    """Predict the probability of inactivity for accounts without a valid flag and a 20% holdout.

    Uses logistic regression on age, source system, tax id type and party count. Training accounts
    are first counted per feature vector. The model is fitted to those weighted rows in a fixed
    order, so its iterations are cheap at any scale and the result is deterministic.
    """
    party_counts = drop_null_keys(relations, RELATION_KEY).groupBy("account_id")
    party_counts = party_counts.agg(F.count_distinct("party_id").alias("party_count"))
    split = _assign_split(
        F.col("active_ind").isin(0, 1), F.col("account_id").rlike(r"[01]\z")
    )
    dataset = materialize(
        current_accounts(accounts)
        .join(party_counts, "account_id", "left")
        .select(
            "account_id",
            split.alias("role"),
            _account_features().alias("cell"),
            (F.col("active_ind") == 0).cast("double").alias("label"),
        )
    )
    is_training = F.col("role") == TRAINING
    counts = dataset.filter(is_training).groupBy("cell", "label").count()
    training_df = materialize(
        counts.repartition(1).sortWithinPartitions("cell", "label")
    )
    label_counts = dict(training_df.groupBy("label").sum("count").collect())
    num_examples = sum(label_counts.values())

    if len(label_counts) < 2:
        probability = F.lit((label_counts.get(1.0, 0) + 1) / (num_examples + 2))
    else:
        estimator = LogisticRegression(
            weightCol="count", regParam=1 / num_examples, tol=1e-5
        )
        model = estimator.fit(
            training_df.withColumn("features", array_to_vector("cell"))
        )
        weights = model.coefficients.toArray().tolist()
        terms = (F.col("cell")[index] * weight for index, weight in enumerate(weights))
        probability = 1 / (1 + F.exp(-sum(terms, model.intercept)))
    return dataset.filter(~is_training).select(
        "account_id", "role", probability.alias("p_inactive")
    )


def _with_address_features(addresses: DataFrame) -> DataFrame:
    """Add feature tokens (``clues``) from the postal code pattern, city and last street word."""
    pattern = F.regexp_replace(normalize_code("postal_code"), "[A-Z]", "A")
    pattern = F.regexp_replace(pattern, "[0-9]", "9")
    cleaned = addresses.withColumns(
        {
            "_pattern": pattern,
            "_city": normalize_text("city"),
            "_street": normalize_text("address_line_1"),
        }
    )
    tokens_expr = """array_compact(concat(
        array('pattern ' || _pattern, 'city ' || _city, 'ending ' || right(_city, 3),
              'street ' || substring_index(_street, ' ', -1)),
        transform(split(coalesce(_city, ''), '[ -]'), word -> 'word ' || word)))"""
    return cleaned.select(*addresses.columns, F.expr(tokens_expr).alias("clues"))


def impute_country(addresses: DataFrame) -> DataFrame:
    """Predict the country for addresses without a known one and for a 10% holdout.

    Uses Naive Bayes on hashed address tokens. The model has a fixed size and is built from integer
    counts, so it trains in one pass and does not depend on row order.
    """
    country = F.col("country_of_address")
    split = _assign_split(country.isin(COUNTRIES), F.col("party_id").endswith("0"))
    dataset = drop_null_keys(addresses, ["party_id"]).withColumn("role", split)
    is_training = F.col("role") == TRAINING
    classes = sorted(
        row[0]
        for row in dataset.filter(is_training).select(country).distinct().collect()
    )

    scoring_df = dataset.filter(~is_training)
    if len(classes) < 2:
        predicted = F.lit((classes or COUNTRIES)[0])
    else:
        hasher = HashingTF(
            inputCol="clues", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        )
        label = (F.array_position(F.lit(classes), country) - 1).cast("double")
        training_df = _with_address_features(dataset.filter(is_training)).withColumn(
            "label", label
        )
        model = NaiveBayes(smoothing=0.05).fit(hasher.transform(training_df))
        scoring_df = model.transform(
            hasher.transform(_with_address_features(scoring_df))
        )
        predicted = F.lit(classes)[F.col("prediction").cast("int")]
    return scoring_df.select(
        "party_id",
        "city",
        "postal_code",
        country,
        "role",
        predicted.alias("predicted_country"),
    )
