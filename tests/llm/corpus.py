"""Synthetic texts and document DataFrames for the corpus tests."""

import random

from pyspark.sql import functions as F

from dipscope.sources.literals import literal_frame

SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni no ma mi mo".split(),
    "bb": "sch ung ber ein keit lich zug pfer öl üb".split(),
    "cc": "да ни ко ст ов ры жи ль ще".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "It's  a 'test'll   'REALLY'\n\n\n don't  ",
    "ΟΔΟΣ İstanbul ǅ ß é Å ﬁ ½ ٣",
    "日本語のテキスト😀👩‍👩‍👧 \x00\x1c\x85\xa0 　 end",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|>",
    "a" * 700 + " " + "-=" * 300 + " " * 400 + "1234567890" * 30,
]

# Column names that the operators use themselves, plus names that need quoting.
COLLIDING_COLUMN_NAMES = (
    """row key line line_no place host count rank digest weight _salt _hash carried
    score SCORE_ kept n_words removed_lines copied_lines n_tokens ids fingerprint lang_pred piece
    part chat a.b""".split()
)


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def table(spark, rows):
    """Create a documents DataFrame from tuples, using defaults for an omitted lang or source."""
    return literal_frame(
        spark, [(*row, *("aa", "site")[len(row) - 2 :]) for row in rows], SCHEMA
    )


def create_documents_df(spark, texts):
    return table(spark, enumerate(texts))


def collect_sorted_by_id(df, *columns) -> list:
    rows = df.orderBy("doc_id").select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def add_clashing_columns(df):
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in COLLIDING_COLUMN_NAMES]
    )


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(
    text: str, max_edits: int, rng: random.Random, alphabet: str = "abé😀 "
) -> str:
    """Apply up to `max_edits` random character insertions, deletions or substitutions."""
    for _ in range(max_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text
