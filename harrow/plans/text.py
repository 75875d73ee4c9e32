"""Text jobs over ``prose_lines`` (file_name, line) and ``page_terms`` (url,term,... records).

Each public function takes ``(spark, tables_dir)``; ``*_SQL`` constants give the same
result in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.operators import text
from harrow.session import scratch
from harrow.sources import sinks
from harrow.sources.files import read_table

# Lines with one trailing CR removed, split at U+0020 with empty tokens dropped.
_COLLAPSE_WORDS_SQL = """
clean AS (SELECT line_id, file_name, regexp_replace(line, '\\r$', '') AS line FROM prose_lines),
words AS (SELECT line_id, file_name, unnest(string_split(line, ' ')) AS word FROM clean)
"""


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prose_lines", ["line_id", "file_name", "line"])


def tokenize_collapse(spark: SparkSession, root: str) -> DataFrame:
    """(line_id, position, token): tokens split at spaces with every empty token dropped."""
    return text.tokenize(_lines(spark, root), "collapse")


def tokenize_escaped(spark: SparkSession, root: str) -> DataFrame:
    """(line_id, position, token): a backslash protects the next space; trailing empties dropped."""
    return text.tokenize(_lines(spark, root), "escaped")


def tokenize_plain(spark: SparkSession, root: str) -> DataFrame:
    """(line_id, position, token): split at every space; inner empties kept, trailing dropped."""
    return text.tokenize(_lines(spark, root), "plain")


WORD_COUNT_SQL = f"""WITH {_COLLAPSE_WORDS_SQL}
SELECT word, count(*) AS n FROM words WHERE word <> '' GROUP BY word"""


def word_count_frame(spark: SparkSession, root: str) -> DataFrame:
    return text.word_count(_lines(spark, root), "collapse")


def run_word_count(spark: SparkSession, root: str, out: str, mode: str = "errorifexists") -> str:
    """Standalone job: write ``word TAB count`` lines to ``out``."""
    sinks.write_delimited(word_count_frame(spark, root), out, "\t", mode)
    return out


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """(word, n) over all lines, case and punctuation kept; written as text and read back."""
    out = run_word_count(spark, root, scratch(spark, "word_count"))
    return _read_counts(spark, out)


def _read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word TAB count`` lines back; a word may hold tabs, so the count follows the last one."""
    lines = spark.read.option("lineSep", "\n").text(path)
    last_tab = F.length("value") - F.locate("\t", F.reverse("value")) + 1
    return lines.select(
        F.expr("substring(value, 1, length(value) - locate('\t', reverse(value)))").alias("word"),
        F.substring(F.col("value"), last_tab + 1, 1 << 30).cast("bigint").alias("n"),
    )


TOP_WORDS_SQL = f"""WITH {_COLLAPSE_WORDS_SQL}, c AS (SELECT word, count(*) AS n FROM words WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c ORDER BY n DESC, word LIMIT 20"""


def top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words with rank 1..k (ties by word)."""
    return text.top_words(word_count_frame(spark, root), k)


WORD_COUNT_PER_FILE_SQL = f"""WITH {_COLLAPSE_WORDS_SQL}
SELECT file_name, word, count(*) AS n FROM words WHERE word <> '' GROUP BY file_name, word"""


def word_count_per_file(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, word, n): word counts within each file, all files in one job."""
    return text.word_count_by(_lines(spark, root), "file_name", "collapse")


def grep_token_count_frame(spark: SparkSession, root: str, needle: str = "ka") -> DataFrame:
    return text.grep_count(_lines(spark, root), needle, "escaped")


def run_grep_token_count(spark: SparkSession, root: str, out: str, needle: str = "ka", mode: str = "errorifexists") -> str:
    """Standalone job: write ``word TAB count`` lines of the tokens containing ``needle`` to ``out``."""
    sinks.write_delimited(grep_token_count_frame(spark, root, needle), out, "\t", mode)
    return out


def grep_token_count(spark: SparkSession, root: str, needle: str = "ka") -> DataFrame:
    """(word, n) of tokens containing ``needle``; written as ``word TAB count`` text and read back."""
    out = run_grep_token_count(spark, root, scratch(spark, "grep_token_count"), needle)
    return _read_counts(spark, out)


INVERTED_INDEX_SQL = """
WITH f AS (SELECT string_split(record, ',') AS f FROM page_terms),
g AS (SELECT f, len(f) - coalesce(list_position(list_reverse(list_transform(f, lambda x: x <> '')), true), len(f) + 1) + 1 AS keep FROM f),
t AS (SELECT f[1] AS url, unnest(f[2:keep]) AS term FROM g WHERE keep > 1)
SELECT term, list(url ORDER BY url) AS urls FROM t GROUP BY term"""


def inverted_index_frame(spark: SparkSession, root: str) -> DataFrame:
    return text.inverted_index(read_table(spark, root, "page_terms", ["record"]))


def run_inverted_index(spark: SparkSession, root: str, out: str, mode: str = "errorifexists") -> str:
    """Standalone job: write ``term TAB url,url,...`` lines to ``out``."""
    index = inverted_index_frame(spark, root)
    sinks.write_delimited(index.select("term", F.array_join("urls", ",").alias("urls")), out, "\t", mode)
    return out


def inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """(term, urls): posting list of every term occurrence."""
    return inverted_index_frame(spark, root)

