"""Test that models beat simple baselines on held-out months without target-month leakage."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, when

from floodpulse import Settings
from floodpulse.jobs import predictions
from floodpulse.models import outlook
from tests.support import assert_same_rows, rows_of, run_named_sql, make_stored_reply

KEY = ["cnes", "competencia"]


@pytest.fixture(scope="module")
def months(sample) -> pd.DataFrame:
    """Return facility-months with lagged values, excluding each facility's first row."""
    df = pd.DataFrame(run_named_sql(sample.folder, "build_monitoring"))
    drops_df = pd.DataFrame(run_named_sql(sample.folder, "peak_and_drop_figures"))
    df = df.merge(drops_df, on=KEY).sort_values(KEY)
    df["pressured"] = df["status_pressao"].isin(["High", "Critical"])
    lagged_df = df.groupby("cnes")[["total_producao_ap", "pressured"]].shift()
    df[["previous", "was_pressured"]] = lagged_df
    return df.dropna(subset="previous")


def assert_covers_held_out_months(
    result_df: pd.DataFrame, months: pd.DataFrame, *columns: str
):
    expected_df = months.query("competencia >= '2025-07'")[[*KEY, *columns]]
    assert_same_rows(
        result_df.iloc[:, :-1].values.tolist(), expected_df.values.tolist()
    )


def brier_score(probability, outcome: pd.Series) -> float:
    return ((probability - outcome.astype(float)) ** 2).mean()


def test_forecast_beats_persistence_baseline_and_saves_model(sample, months):
    result_df = sample.run(predictions.forecast_production).toPandas()
    assert_covers_held_out_months(result_df, months, "total_producao_ap", "previous")
    log_df = np.log1p(result_df[["actual", "previous", "forecast"]].clip(lower=0))
    log_mae = log_df.sub(log_df["actual"], axis=0).abs().mean()
    assert log_mae["forecast"] < log_mae["previous"]
    assert result_df["forecast"].between(0, 1e9).all()
    model = LinearRegressionModel.load(
        f"{sample.settings.output_dir}/models/production_forecast"
    )
    assert model.coefficients.toArray().any()


def test_drop_model_beats_base_rate(sample, months):
    result_df = sample.run(predictions.predict_abrupt_drop).toPandas()
    assert_covers_held_out_months(result_df, months, "abrupt_drop")
    base_rate = months.query("competencia < '2025-07'")["abrupt_drop"].mean()
    assert result_df["probability"].between(0, 1).all()
    outcome = result_df["abrupt_drop"]
    assert brier_score(result_df["probability"], outcome) < 0.95 * brier_score(
        base_rate, outcome
    )


def test_pressure_model_beats_persistence_baseline(sample, months):
    result_df = sample.run(predictions.predict_pressure).toPandas()
    with_beds_df = months.query("capacidade_real_sus > 0")
    assert_covers_held_out_months(result_df, with_beds_df, "pressured", "was_pressured")
    baseline_score = brier_score(
        result_df["was_pressured"].astype(float), result_df["pressured"]
    )
    assert (
        brier_score(result_df["probability"], result_df["pressured"])
        < 0.9 * baseline_score
    )


@pytest.mark.parametrize(
    "predict",
    [
        outlook.forecast_production,
        outlook.predict_abrupt_drop,
        outlook.predict_pressure,
    ],
)
def test_no_data_leakage_from_target_or_later_months(
    sample, check_concurrently, predict
):
    monitoring_df = sample.spark.read.parquet(
        f"{sample.settings.output_dir}/final/monitoring"
    )
    changes = {
        "total_producao_ap": 1e6,
        "taxa_ocupacao_estimada": 9.0,
        "status_pressao": "High",
    }
    is_future = col("competencia") >= "2025-08"
    perturbed_df = monitoring_df.withColumns(
        {
            name: when(is_future, value).otherwise(col(name))
            for name, value in changes.items()
        }
    )

    def get_august_rows(fit) -> list[tuple]:
        august_df = fit.rows.where("competencia = '2025-08'")
        return rows_of(august_df, "cnes", august_df.columns[-1])

    check_concurrently(
        lambda predict: assert_same_rows(
            get_august_rows(predict(perturbed_df)),
            get_august_rows(predict(monitoring_df)),
        )
    )


def test_next_month_outlook_matches_backtest_predictions(sample):
    monitoring_df = sample.spark.read.parquet(
        f"{sample.settings.output_dir}/final/monitoring"
    )
    outlook_df = outlook.next_month_outlook(
        monitoring_df.where("competencia < '2025-07'"), outlook.SavedModels()
    )
    for predict, column in (
        (outlook.forecast_production, "forecast"),
        (outlook.predict_abrupt_drop, "drop_probability"),
        (outlook.predict_pressure, "pressure_probability"),
    ):
        july_df = predict(monitoring_df).rows.where("competencia = '2025-07'")
        matched_df = outlook_df.join(july_df, KEY, "semi")
        assert_same_rows(
            rows_of(matched_df, *KEY, column),
            rows_of(july_df, *KEY, july_df.columns[-1]),
        )


def test_outlook_uses_saved_model(spark, awkward_folder, settings):
    def run_job(job, job_settings=settings) -> pd.DataFrame:
        return (
            job(spark, awkward_folder, job_settings)
            .toPandas()
            .set_index("cnes")
            .sort_index()
        )

    new_model_df = run_job(predictions.next_month_outlook)
    run_job(predictions.forecast_production, replace(settings, holdout_from="2024-09"))
    saved_model_df = run_job(predictions.next_month_outlook)
    assert set(new_model_df["competencia"]) == {"2026-01"}
    assert not np.allclose(saved_model_df["forecast"], new_model_df["forecast"])
    np.testing.assert_allclose(
        saved_model_df["drop_probability"], new_model_df["drop_probability"]
    )


@pytest.mark.parametrize("holdout_from", ["1600-01", "2024-02", "2025-07"])
@pytest.mark.parametrize(
    "predict",
    [
        outlook.forecast_production,
        outlook.predict_abrupt_drop,
        outlook.predict_pressure,
    ],
)
def test_models_handle_edge_cases_and_small_or_empty_training_sets(
    awkward, check_concurrently, predict, holdout_from
):
    def check_predictions(predict, holdout_from: str) -> None:
        df = awkward.spark.read.parquet(
            f"{awkward.settings.output_dir}/final/monitoring"
        )
        fit = predict(df, Settings(holdout_from=holdout_from))
        predicted = fit.rows.toPandas().iloc[:, -1]
        assert (
            len(predicted) and np.isfinite(predicted).all() and (predicted >= 0).all()
        )
        assert fit.scores.first()[0] is not None

    check_concurrently(check_predictions)


def test_model_is_not_saved_without_training_data(
    spark, awkward_folder, settings, caplog
):
    predictions.predict_pressure(
        spark, awkward_folder, replace(settings, holdout_from="1600-01")
    )
    assert "nothing to learn from" in caplog.text
    assert not Path(settings.output_dir).exists()


def test_cluster_inertia_does_not_exceed_low_water_quartile_baseline(sample):
    clustered_df = (
        sample.run(predictions.seasonal_profile_clusters).toPandas().sort_values("cnes")
    )
    df = pd.DataFrame(run_named_sql(sample.folder, "build_monitoring"))
    means_df = df.pivot_table(
        "total_producao_ap", "cnes", df["competencia"].str[5:]
    ).dropna()
    means_df = means_df[means_df.mean(axis=1) > 0]
    profiles = np.stack(clustered_df["profile"])
    assert list(clustered_df["cnes"]) == list(means_df.index)
    np.testing.assert_allclose(profiles, means_df.div(means_df.mean(axis=1), axis=0))

    def compute_inertia(groups) -> float:
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    clusters = [
        profiles[clustered_df["cluster_no"] == cluster_no] for cluster_no in range(4)
    ]
    quartiles = np.array_split(profiles[np.argsort(profiles[:, 6:11].sum(axis=1))], 4)
    assert compute_inertia(clusters) <= compute_inertia(quartiles)
    stored_df = sample.spark.read.parquet(
        f"{sample.settings.output_dir}/models/seasonal_profiles"
    )
    expected = [
        (n, len(group), group.mean(axis=0).tolist()) for n, group in enumerate(clusters)
    ]
    assert_same_rows(stored_df.collect(), expected)


def test_alert_level_is_predicted_from_analysis_text_only(sample):
    result_df = sample.run(predictions.infer_alert_level).toPandas()
    replies_df = pd.DataFrame(run_named_sql(sample.folder, "parse_replies"))
    replies_df = replies_df[replies_df["analise_situacional"].fillna("") != ""]
    assert sorted(result_df["reply_id"]) == sorted(replies_df["reply_id"])
    result_df = result_df.merge(replies_df, on="reply_id")
    assert (
        result_df.groupby("analise_situacional")["predicted_level"].nunique() == 1
    ).all()

    test_df = result_df.query("subset == 'test'")
    majority_class = result_df.query("subset == 'train'")["stated_level"].mode()[0]
    assert (test_df["competence"] >= "2025-07").all()
    accuracy = (test_df["predicted_level"] == test_df["stated_level"]).mean()
    assert accuracy >= (test_df["stated_level"] == majority_class).mean() + 0.1

    model = PipelineModel.load(f"{sample.settings.output_dir}/models/alert_level")
    input_df = sample.spark.createDataFrame(
        test_df[["reply_id", "analise_situacional"]]
    )
    expected = test_df[["reply_id", "predicted_level"]].values.tolist()
    assert_same_rows(
        rows_of(model.transform(input_df), "reply_id", "predicted_level"), expected
    )


def make_fake_replies(*payloads: dict) -> list[dict]:
    """Build stored reply records from synthetic response payloads."""
    return [
        make_stored_reply(n, None, json.dumps(payload))
        for n, payload in enumerate(payloads)
    ]


@pytest.mark.parametrize(
    ("examples", "predicted"),
    [
        (
            [("calma", "Baixo"), ("surto", "Alto"), ("novo surto", "?")],
            ["Baixo", "Alto", "Alto"],
        ),
        ([("12", "Médio"), ("34", None)], ["Médio", "Médio"]),
        ([("surto", None)], ["Baixo"]),
    ],
)
def test_alert_level_with_few_classes_tokens_or_examples(
    spark, raw_folder, examples, predicted
):
    payloads = [
        {"analise_situacional": text, "nivel_alerta": level} for text, level in examples
    ]
    result_df = predictions.infer_alert_level(
        spark, raw_folder(model_replies=make_fake_replies(*payloads))
    )
    assert [row[-1] for row in rows_of(result_df)] == predicted


def test_actions_on_same_topic_share_theme(spark, raw_folder):
    topics = ("o cloro líquido", "as vacinas infantis", "o motor reserva")
    actions = [
        f"{verb} {topic} {deadline}."
        for topic in topics
        for verb in ("Repor", "Conferir")
        for deadline in ("nesta semana", "em quinze dias")
    ]
    replies = make_fake_replies({"recomendacoes_prioritarias": [*actions, "", None]})
    themes_df = predictions.recommendation_themes(
        spark, raw_folder(model_replies=replies)
    )
    assert rows_of(themes_df, "municipality", "theme", "actions", "share") == [
        ("Unknown", "cloro, líquido", 4, 4 / 13),
        ("Unknown", "infantis, vacinas", 4, 4 / 13),
        ("Unknown", "motor, reserva", 4, 4 / 13),
        ("Unknown", "sem tema", 1, 1 / 13),
    ]


def test_themes_account_for_every_action(tables):
    themes_df = tables.run(predictions.recommendation_themes).toPandas()
    assert themes_df["actions"].sum() == len(
        run_named_sql(tables.folder, "recommended_actions")
    )
    np.testing.assert_allclose(
        themes_df.groupby(["municipality", "season"])["share"].sum(), 1
    )


def make_synthetic_word(index: int) -> str:
    return "".join(chr(ord("k") + int(digit)) for digit in f"{index:05d}") + "x"


def test_rare_token_can_determine_alert_level(spark, raw_folder):
    examples = [("rio calmo", "Baixo")] * 1000 + [("rio calmo cólera", "Alto")] * 15
    examples.append(("rio calmo com cólera", None))
    payloads = [
        {"analise_situacional": text, "nivel_alerta": level} for text, level in examples
    ]
    result_df = predictions.infer_alert_level(
        spark, raw_folder(model_replies=make_fake_replies(*payloads))
    )
    assert rows_of(result_df.where("subset = 'unlabelled'"), "predicted_level") == [
        ("Alto",)
    ]


def test_frequent_action_retains_theme_with_large_vocabulary(spark, raw_folder):
    words = [make_synthetic_word(index) for index in range(21_000)]
    noise_actions = [
        " ".join(words[start : start + 100]) for start in range(0, len(words), 50)
    ]
    replies = make_fake_replies(
        {"recomendacoes_prioritarias": noise_actions + ["Repor cloro."] * 1000}
    )
    themes_df = predictions.recommendation_themes(
        spark, raw_folder(model_replies=replies)
    )
    assert dict(rows_of(themes_df, "theme", "actions"))["cloro"] == 1000
