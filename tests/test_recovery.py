"""Reading back what jobs wrote: unusual keys, half-written batches, replaced output."""

from __future__ import annotations

from pyspark.sql import functions as F
from harrow.plans import mail
from harrow.streaming.jobs import batch_path, read_batches


def test_half_written_attempt_is_not_read(spark, tmp_out):
    whole = spark.range(10).withColumn("v", F.lit(1))
    attempts = sorted(batch_path(tmp_out, 0) for _ in range(2))
    whole.where("id < 3").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(attempts[0])
    whole.write.parquet(attempts[1])
    whole.write.parquet(batch_path(tmp_out, 1))
    got = read_batches(spark, tmp_out)
    assert sorted((r.batch, r.id) for r in got.collect()) == [(b, i) for b in (0, 1) for i in range(10)]


def test_scores_can_replace_their_own_output(spark, tmp_out):
    files = [(1, "maildir/a/1.", b"x: y\n\nriver stone river"), (2, "maildir/a/2.", b"x: y\n\nstone cloud")]
    spark.createDataFrame(files, "file_id long, filename string, contents binary").write.parquet(f"{tmp_out}/mail_files.parquet")
    first = mail.run_tf_idf(spark, tmp_out, f"{tmp_out}/scores").count()
    assert mail.run_tf_idf(spark, tmp_out, f"{tmp_out}/scores", mode="overwrite").count() == first > 0
