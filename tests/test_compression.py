from pyarrow.parquet import read_metadata

from twinsift.scratch import materialize


def test_tables_and_intermediate_results_are_written_with_zstd(spark, target):
    df = spark.range(100, numPartitions=1)
    log = target.batch_table("silver", "log")
    log.append(df)
    for stored_df in (
        materialize(df),
        target.table("gold", "plain").store(df),
        log.read(),
    ):
        assert {
            read_metadata(path).row_group(0).column(0).compression
            for path in stored_df.inputFiles()
        } == {"ZSTD"}
