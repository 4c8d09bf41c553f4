"""Small synthetic corpora for tests."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from forecourt.session import create_local_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ré sa ti vo wü zy".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """arc bucket count digest fingerprint group identity ids key label length n offset
payload position rank row score sequence_id shard size slice slot spans start stays stream toxic
value vector""".split()
)


def generate_text(seed, num_words):
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_edge_case_rows(first_id=9000):
    """Return rows with null, empty, blank, very long or unusual text, a null id and a duplicate."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "word",
        "ÉCOLE École \u212a ſ",
        "a\u00a0 b\u2003\n\nc\u3000 d  \n e\x00f\x1c g\x85 ",
        "😀 漢字かな ▁ it's <|endoftext|> <s>",
        generate_text("long", 30_000),
        "x" * 20_000,
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, (None, generate_text("anonymous", 30)), rows[3]]


def frame(spark, rows, schema="doc_id long, text string"):
    """Create a three-partition DataFrame from the rows, adding all the conflicting columns."""
    df = create_local_dataframe(spark, rows, schema).repartition(3)
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(extra_columns, lit("mine")))


def collect_row_counts(df, *columns):
    return Counter(tuple(row) for row in df.select(*columns).collect())
