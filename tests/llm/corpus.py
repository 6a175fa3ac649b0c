"""Small test corpora. All text, including the junk samples, is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, get_test_data_dir

_SYLLABLES = "ka lo mi ren tu sa vel or ni pa du é ß ish an the".split()
# Names that the operators use for their output and intermediate columns.
_CONFLICTING_COLUMN_NAMES = """
    kept score count size block row row_key text_key text_no n_bytes n_words start end ids secrets
    leaks trusted draw leader piece offset license term _key
""".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(rng.randrange(10**9), 1) + "x"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return null, empty, long, periodic and non-ASCII texts, plus null/duplicate IDs and rows."""
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    complement = thue_morse.translate(str.maketrans("ab", "ba"))
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "12345 !?",
        "x",
        "one two",
        "ONE  two\n",
        "É é é \x85 \x00 \x1c 😀😀 漢字 İ ſ",
        "a b c\na b c\n\n\n \n \na b c\r\na b c",
        "ha " * 400,
        "z" * 300,
        "z" * 70,
        f"{thue_morse} {thue_morse} {complement} {thue_morse} {thue_morse} {thue_morse}\n{thue_morse}\n{complement}",
        generate_text(1, 30_000),
        generate_text(2, 80),
        generate_text(2, 80),
    ]
    rows = list(enumerate(texts, start=-2))
    return [
        *rows,
        rows[-1],
        (13, generate_text(3, 70)),
        (None, generate_text(2, 80)),
        (None, None),
        (2**62, "x"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame with ``extra_schema`` and collision-prone columns."""
    docs_df = make_df(
        spark, f"doc_id long, text string{extra_schema and ', '}{extra_schema}", rows
    ).repartition(2)
    return docs_df.withColumns(
        {name: F.lit("other") for name in _CONFLICTING_COLUMN_NAMES}
    )


def read_test_data_rows(
    table_name: str = "documents", scale: str = "sf0.01"
) -> list[dict]:
    return pq.read_table(f"{get_test_data_dir(scale)}/{table_name}.parquet").to_pylist()
