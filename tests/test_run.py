"""The command-line runner writes a job's output, refuses an existing one, and replaces it on request."""

from __future__ import annotations

import glob

import pytest

from harrow.plans import run


def test_runner_writes_refuses_and_replaces(spark, data_dir, tmp_out):
    out = f"{tmp_out}/words"
    run.main(["word_count", f"{data_dir}/sf0.001", out])
    lines = [ln for f in glob.glob(f"{out}/part-*") for ln in open(f, encoding="utf-8").read().split("\n") if ln]
    assert lines and all("\t" in ln for ln in lines)
    with pytest.raises(Exception):
        run.main(["word_count", f"{data_dir}/sf0.001", out])
    run.main(["word_count", f"{data_dir}/sf0.001", out, "--mode", "overwrite"])
    assert glob.glob(f"{out}/part-*")


@pytest.mark.parametrize("job", sorted(set(run.JOBS) - {"word_count"}))
def test_every_job_writes_refuses_and_replaces(spark, data_dir, tmp_out, job):
    out = f"{tmp_out}/{job}"
    run.main([job, f"{data_dir}/sf0.001", out])
    with pytest.raises(Exception):
        run.main([job, f"{data_dir}/sf0.001", out])
    run.main([job, f"{data_dir}/sf0.001", out, "--mode", "overwrite"])
    assert glob.glob(f"{out}/**/part-*", recursive=True)


def lines_of(out):
    return [ln.split("\t") for f in glob.glob(f"{out}/part-*") for ln in open(f, encoding="utf-8").read().split("\n") if ln]


def test_runner_passes_needle_and_size(spark, data_dir, tmp_out):
    run.main(["grep_token_count", f"{data_dir}/sf0.001", f"{tmp_out}/grep", "--needle", "th"])
    assert lines_of(f"{tmp_out}/grep") and all("th" in word for word, _ in lines_of(f"{tmp_out}/grep"))
    run.main(["peak_close_window", f"{data_dir}/sf0.001", f"{tmp_out}/peak", "--size", "2"])
    assert {position for _, position, _, _ in lines_of(f"{tmp_out}/peak")} == {"1", "2"}
    with pytest.raises(SystemExit):
        run.main(["word_count", f"{data_dir}/sf0.001", f"{tmp_out}/words", "--size", "2"])


def test_runner_passes_symbol(spark, data_dir, tmp_out):
    symbol = spark.read.parquet(f"{data_dir}/sf0.001/quotes.parquet").selectExpr("min(symbol)").first()[0]
    out = f"{tmp_out}/obv"
    run.main(["on_balance_volume", f"{data_dir}/sf0.001", out, "--symbol", symbol])
    lines = [ln for f in glob.glob(f"{out}/part-*") for ln in open(f, encoding="utf-8").read().split("\n") if ln]
    assert lines and {ln.split("\t")[0] for ln in lines} == {symbol}
