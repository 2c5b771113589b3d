import os

from eventsluice.session import (
    disable_fast_avro_reader,
    materialize,
    settings,
    tune_for_small_files,
    workspace,
)

CONFIG_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def test_overlapping_settings_contexts_can_exit_in_any_order(spark):
    first = settings(spark, {CONFIG_KEY: "1k"})
    second = settings(spark, {CONFIG_KEY: "2k"})
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(CONFIG_KEY) == "2k"
    second.__exit__(None, None, None)
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_workspace_deletes_intermediate_tables_and_keeps_result(spark):
    with workspace(spark, "test") as save:
        intermediate_df = save(spark.range(5), "step")
        result_df = materialize(intermediate_df.filter("id > 1"), "result")
        intermediate_files = intermediate_df.inputFiles()
    assert intermediate_files and not any(
        os.path.exists(file.removeprefix("file://")) for file in intermediate_files
    )
    assert result_df.count() == 3


def test_tune_for_small_files_disables_fast_avro_reader(spark):
    generic_data = getattr(spark._jvm, "org.apache.avro.generic.GenericData").get()
    generic_data.setFastReaderEnabled(True)
    tune_for_small_files(spark.newSession())
    assert not generic_data.isFastReaderEnabled()


def test_tasks_disable_fast_avro_reader_on_cluster(spark, monkeypatch):
    java_system = getattr(spark._jvm, "java.lang.System")
    java_system.clearProperty("org.apache.avro.fastread")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    disable_fast_avro_reader(spark)
    assert java_system.getProperty("org.apache.avro.fastread") == "false"
