"""End-to-end tests for CLI commands, chained in typical user workflows."""

import pytest

from riskloom.cli import main
from tests import made_up
from tests.comparing import count_rows_by_value

FEATURES = " ".join(made_up.FEATURES)


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        main(command.split())
        return capsys.readouterr().out

    return run_command


@pytest.fixture(scope="module")
def loans(table, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables") / "loans")
    table(made_up.loans(200), made_up.LOAN_SCHEMA).write.parquet(path)
    return path


@pytest.fixture
def feed(spark, loans, tmp_path):
    messages_df = spark.read.parquet(loans).where("uid = 'u1'")
    messages_df.selectExpr(
        "*", "1L AS msg_id", "timestamp_ntz'2025-01-01' AS sent_at"
    ).write.parquet(f"{tmp_path}/feed")
    return f"{tmp_path}/feed"


def test_tfrecord_pipeline_from_feature_table_to_predictions(spark, run, loans, output):
    assert "repeated_key" in run(
        f"validate --table {loans} --features {FEATURES} --output {output}/checks"
    )
    prepare_command = f"prepare --table {loans} --features {FEATURES} --output {output}/sets --shards 2"
    assert "train, testA, dataset" in run(prepare_command)
    assert "nothing" in run(f"{prepare_command} --resume")
    assert "part-00001.tfrecord|complete" in run(
        f"audit --records {output}/sets/train --width 4"
    )
    assert "val_loss" in run(
        f"train --records {output}/sets --width 4 --output {output}/network --epochs 1"
    )
    run(
        f"score --records {output}/sets/dataset --weights {output}/network/model/final --output {output}/scores"
    )
    assert count_rows_by_value(
        spark.read.parquet(f"{output}/scores/predictions"), "uid"
    ) == count_rows_by_value(spark.read.parquet(loans), "uid")
    assert "dataset|207" in run(
        f"reshard --records {output}/sets --width 4 --output {output}/fewer --shards 1"
    )
    fine_tune_command = f"fine-tune --packed {output}/sets/packed --weights {output}/network/model/final --output {output}/tuned"
    assert "val_loss" in run(f"{fine_tune_command} --epochs 1")


def test_selected_features_are_prepared_and_staged_for_training(
    spark, run, loans, output
):
    assert "unusable" in run(
        f"select --table {loans} --features {FEATURES} --output {output} --correlation-limit 1"
    )
    run(
        f"prepare --table {loans} --feature-list {output}/features --output {output}/sets --shards 1"
    )
    assert (
        len(spark.read.parquet(f"{output}/sets/vectors").first().f)
        == len(made_up.FEATURES) - 1
    )
    stdout = run(
        f"stage --records {output}/sets --store {output}/store --trainer {output}/trainer"
    )
    assert "testA/part-00000.tfrecord" in stdout


def test_calibrate_supports_both_score_directions(spark, run, loans, output):
    assert "prob" in run(
        f"calibrate --table {loans} --scores debt outside --high-is-safe outside --output {output}"
    )
    assert (
        spark.read.parquet(f"{output}/probabilities").count()
        == 2 * spark.read.parquet(loans).count()
    )


def test_trained_network_reports_metrics_and_serving_matches_batch_scores(
    spark, run, loans, feed, output
):
    assert "testB" in run(
        f"train-and-score --table {loans} --features {FEATURES} --output {output} --epochs 1"
    )
    assert "prob2_auc" in run(
        f"report --table {output}/predictions --scores prob prob2 --output {output}/by-split"
    )
    assert spark.read.parquet(f"{output}/by-split").count() == 3
    batch_score = (
        spark.read.parquet(f"{output}/predictions")
        .where("uid = 'u1'")
        .selectExpr("string(prob)")
        .first()[0]
    )
    assert batch_score in run(
        f"serve --landing {feed} --like {feed} --model {output} --output {output}/served"
    )
    spark.read.parquet(loans).select(
        "uid", "biz_date", *made_up.FEATURES
    ).write.parquet(f"{output}/unlabelled")
    run(
        f"score-features --table {output}/unlabelled --model {output} --output {output}/later"
    )
    rescored_df = spark.read.parquet(f"{output}/later")
    assert rescored_df.columns == ["uid", "biz_date", "prob", "prob2"]
    assert count_rows_by_value(rescored_df) == count_rows_by_value(
        spark.read.parquet(f"{output}/predictions"), *rescored_df.columns
    )


def test_app_model_trains_and_scores_with_custom_column_names(
    spark, table, run, output
):
    table(made_up.users(100), "id long, apps string, grade string").write.parquet(
        f"{output}/users"
    )
    common_args = f"--table {output}/users --key id --text apps"
    assert "weighted avg" in run(
        f"train-apps {common_args} --label grade --output {output}/model"
    )
    run(f"score-apps {common_args} --model {output}/model --output {output}/scores")
    assert spark.read.parquet(f"{output}/scores").columns == [
        "id",
        "predicted",
        "p_high",
    ]


def test_merges_feature_messages_and_label_reports_into_stored_tables(
    spark, run, loans, feed, output
):
    common_args = f"--create-from {loans} --quarantine {output}/quarantine"
    assert "updated|1 " in run(
        f"merge-features --store {output}/features --feed {feed} --features {FEATURES} {common_args}"
    )
    reports_df = spark.read.parquet(feed).withColumnsRenamed(
        {"msg_id": "report_id", "sent_at": "reported_at"}
    )
    reports_df.withColumn("label", 1 - reports_df.label).write.parquet(
        f"{output}/reports"
    )
    old_label = reports_df.first().label
    stdout = run(
        f"merge-labels --store {output}/labels --reports {output}/reports {common_args}"
    )
    assert f"|{old_label}|{1 - old_label}|1|" in stdout.replace(" ", "")


def test_merges_uploads_into_stored_app_lists(table, run, output):
    table(
        [(1, "chat bank", "low"), (2, "chat", None)], made_up.USER_SCHEMA
    ).write.parquet(f"{output}/users")
    uploads_df = table(
        [(1, 1, "chat loans"), (2, None, "bank")],
        "upload_id long, user_id long, applist string",
    )
    uploads_df.selectExpr(
        "*", "timestamp_ntz'2025-01-01' AS uploaded_at"
    ).write.parquet(f"{output}/uploads")
    source_args = f"--create-from {output}/users --uploads {output}/uploads"
    stdout = run(
        f"merge-apps --store {output}/apps {source_args} --quarantine {output}/quarantine"
    ).replace(" ", "")
    assert "|chat|0|2|" in stdout and "|loans|1|1|" in stdout and "bank" not in stdout


def test_named_query_writes_to_catalog_table(spark, run, data_dir):
    assert "testA" in run(
        f"query --name weighted_log_loss --data {data_dir} --output losses"
    )
    assert spark.table("losses").count() == 3


@pytest.mark.parametrize(
    "command",
    ["report --table {loans} --scores absent", "query --name absent --data ."],
)
def test_invalid_argument_exits_with_error_message_instead_of_traceback(
    run, loans, capsys, command
):
    with pytest.raises(SystemExit, match="2"):
        run(command.format(loans=loans))
    assert "absent" in capsys.readouterr().err
