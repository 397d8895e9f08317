"""Alert level classification and theme clustering for LLM-generated text."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    Normalizer,
    RegexTokenizer,
    StopWordsRemover,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
)

from floodpulse import labels
from floodpulse.models import FitResult, fit_if_possible, fit_kmeans
from floodpulse.operators.counting import rank_by_count, share_of_group
from floodpulse.operators.joins import attach
from floodpulse.operators.shaping import segment
from floodpulse.plans.alerts import UNPLACED, recommended_actions
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.storage import materialize

NO_THEME = "sem tema"
OTHER_THEMES = "outros temas"

_WORD = r"[\p{L}\p{M}]+"

# Feature hashing dimension. With hashing, no word is ever out of vocabulary.
_NUM_FEATURES = 1 << 16

# Actions start with an infinitive and end with a deadline. Neither indicates the theme.
_OPENING_VERB = r"(?U)\A\W*\w+[aeio]r\b"
_DEADLINE_WORDS = (
    "antes",
    "depois",
    "durante",
    "início",
    "fim",
    "prazo",
    "hoje",
    "nesta",
    "neste",
    "próxima",
    "próximas",
    "próximo",
    "próximos",
    "dia",
    "dias",
    "semana",
    "semanas",
    "mês",
    "meses",
    "sete",
    "dez",
    "quinze",
    "trinta",
)

_WORDS_IN_THEME_NAME = 2

# Minimum share of a theme's actions that must contain a word for it to be a keyword.
_TYPICAL_SHARE = 0.05


def _build_level_classifier(levels: list[str], reg_param: float) -> Pipeline:
    text_col = "analise_situacional"
    return Pipeline(
        stages=[
            RegexTokenizer(
                inputCol=text_col, outputCol="words", pattern=_WORD, gaps=False
            ),
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=_NUM_FEATURES,
                binary=True,
            ),
            LogisticRegression(
                family="multinomial",
                regParam=reg_param,
                standardization=False,
                maxIter=30,
            ),
            IndexToString(
                inputCol="prediction", outputCol="predicted_level", labels=levels
            ),
        ]
    )


def infer_alert_level(parsed_df: DataFrame, settings: Settings = DEFAULTS) -> FitResult:
    """Predict each reply's alert level from its analysis text alone, using logistic regression.

    Replies with a valid level go to the ``train`` subset before ``settings.holdout_from`` and to
    the ``test`` subset from then on. All other replies are ``unlabelled``.
    """
    stated_level = when(
        col("nivel_alerta").isin(*labels.ALERT_LEVELS), col("nivel_alerta")
    )
    subset = (
        when(stated_level.isNull(), "unlabelled")
        .when(col("competence") >= settings.holdout_from, "test")
        .otherwise("train")
    )
    texts_df = materialize(
        parsed_df.where(col("analise_situacional") != "").select(
            "reply_id",
            subset.alias("subset"),
            stated_level.alias("stated_level"),
            "analise_situacional",
        )
    )
    train_df = segment(texts_df, subset="train")
    distinct_levels = sort_array(collect_set("stated_level"))
    levels, num_examples = train_df.agg(distinct_levels, count("*")).first()
    if levels:
        label = array_position(lit(levels), col("stated_level")) - 1
        # Scale regularization by 1/n (the weight of one example) so rare words still contribute.
        classifier = _build_level_classifier(levels, 1 / num_examples)
        model = classifier.fit(train_df.withColumn("label", label))
        # Clear the training summary: it references the session, which cannot be sent to tasks.
        model.stages[-2]._java_obj.setSummary(
            texts_df.sparkSession._jvm.scala.Option.empty()
        )
        scored_df = model.transform(texts_df)
    else:
        model = None
        scored_df = texts_df.withColumn("predicted_level", lit(labels.LOW_ALERT))
    predictions_df = scored_df.select(
        "reply_id", "subset", "stated_level", "predicted_level"
    )
    is_correct = (col("predicted_level") == col("stated_level")).cast("double")
    metrics_df = segment(predictions_df, subset="test").agg(
        count("*").alias("test_rows"), avg(is_correct).alias("accuracy")
    )
    return FitResult(model, predictions_df, metrics_df)


def recommendation_themes(parsed_df: DataFrame, num_themes: int = 8) -> DataFrame:
    """Count recommended actions by municipality, season and theme, with an example of each.

    Themes are k-means clusters of the actions' hashed TF-IDF vectors, named after their top
    keywords. Actions with none of their cluster's keywords are assigned to ``outros temas``, and
    those with no words left after preprocessing to ``sem tema``.
    """
    group_cols = list(UNPLACED)
    stop_words = [
        *StopWordsRemover.loadDefaultStopWords("portuguese"),
        *_DEADLINE_WORDS,
    ]
    action_text = regexp_replace(lower("action"), _OPENING_VERB, "")
    words = array_except(
        regexp_extract_all(action_text, lit(_WORD), 0), lit(stop_words)
    )
    actions_df = materialize(
        recommended_actions(parsed_df, *group_cols)
        .fillna(UNPLACED)
        .groupBy(*group_cols, "action")
        .count()
        .withColumn("words", words)
    )
    return (
        _with_theme(actions_df, num_themes)
        .groupBy(*group_cols, "theme")
        .agg(
            F.sum("count").alias("actions"),
            F.max(struct("count", "action"))["action"].alias("example_action"),
        )
        .withColumn("share", share_of_group("actions", group_cols))
    )


def _with_theme(actions_df: DataFrame, num_themes: int) -> DataFrame:
    has_words = size("words") > 0
    docs_df = materialize(
        actions_df.where(has_words).groupBy("words").agg(F.sum("count").alias("count"))
    )
    clustered_df = materialize(_with_cluster(docs_df, num_themes))
    keywords_df = materialize(_score_cluster_keywords(clustered_df))
    ranked_df = keywords_df.withColumn(
        "place", rank_by_count(["cluster"], "word", "weight")
    )
    sorted_keywords = sort_array(collect_list(struct("place", "word")))["word"]
    theme_names_df = (
        ranked_df.where(col("place") <= _WORDS_IN_THEME_NAME)
        .groupBy("cluster")
        .agg(array_join(sorted_keywords, ", ").alias("theme"))
    )
    words_df = clustered_df.select("words", "cluster", explode("words").alias("word"))
    matched_df = (
        attach(words_df, keywords_df, ["cluster", "word"], "semi")
        .drop("word")
        .distinct()
    )
    themed_df = attach(
        actions_df, attach(matched_df, theme_names_df, ["cluster"]), ["words"]
    )
    fallback = when(has_words, OTHER_THEMES).otherwise(NO_THEME)
    return themed_df.withColumn("theme", coalesce("theme", fallback))


def _with_cluster(docs_df: DataFrame, k: int) -> DataFrame:
    tf_idf = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="counts", numFeatures=_NUM_FEATURES),
            IDF(inputCol="counts", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="features"),
        ]
    )
    tf_idf_model = fit_if_possible(tf_idf, docs_df)
    features_df = tf_idf_model and tf_idf_model.transform(docs_df)
    kmeans = features_df and fit_kmeans(
        features_df, k, weightCol="count", predictionCol="cluster"
    )
    clustered_df = (
        kmeans.transform(features_df)
        if kmeans
        else docs_df.withColumn("cluster", lit(0))
    )
    return clustered_df.select("words", "count", "cluster")


def _score_cluster_keywords(clustered_df: DataFrame) -> DataFrame:
    """Score each cluster's keywords as action count times the cluster's share of that word."""
    sizes_df = clustered_df.groupBy("cluster").agg(F.sum("count").alias("size"))
    counts_df = (
        clustered_df.select("cluster", "count", explode("words").alias("word"))
        .groupBy("cluster", "word")
        .agg(F.sum("count").alias("count"))
        .withColumn("weight", col("count") * share_of_group("count", ["word"]))
    )
    is_keyword = col("count") >= _TYPICAL_SHARE * col("size")
    return (
        attach(counts_df, sizes_df, ["cluster"])
        .where(is_keyword)
        .select("cluster", "word", "weight")
    )
