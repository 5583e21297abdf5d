"""Small synthetic corpora for tests."""

import random

from pyspark.sql.functions import lit

from tests.support import create_df

SYLLABLES = "ka lo mi ne su tra vel on ix ba dré ün qua zo pi fen".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two WORDS",
    "two\u00a0words\x1cglued\x85",
    "İstanbul ǅ ß ﬁ e\u0301 日本語のテキスト 🙂🙂 \U0010fffd \x00 ▁x",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|endoftext|>b | | || it's I'LL 1234567",
    "  spaces   between    words     and " + " " * 37 + "after  ",
]

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row key id variant digest node root gone hits kept score toxic lot pool start length "
    "shard slot cell count _salt address payload"
).split() + ["with.dot"]


def generate_text(seed, num_words):
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words with new, unique words."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def make_edge_case_documents():
    """Return edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text("long", 60_000),
                generate_text(1, 80),
                generate_text(1, 80),
            ]
        )
    )
    return rows + [
        rows[-1],
        (rows[-1][0], generate_text(2, 80)),
        (None, generate_text(3, 80)),
        (None, None),
    ]


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def create_documents_df(spark, rows, num_partitions=3):
    """Create a documents DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_df(spark, rows, doc_id="bigint", text="string").repartition(
            num_partitions
        )
    )


def read_table_rows(spark, folder, table_name, *columns):
    return [
        tuple(row)
        for row in spark.read.parquet(f"{folder}/{table_name}.parquet")[
            columns
        ].collect()
    ]
