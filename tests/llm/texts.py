"""Small test corpora. All texts are synthetic."""

import random

from orderlake.schemas import BIGINT, INT, STRING, columns
from tests.helpers import create_df

DOCUMENTS_SCHEMA = columns(
    doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, n_chars=BIGINT
)
LABELS_SCHEMA = columns(doc_id=BIGINT, quality=INT, toxic=INT)
BENCHMARK_SCHEMA = columns(item_id=BIGINT, text=STRING)
PAGES_SCHEMA = columns(page_id=BIGINT, url=STRING, html=STRING)

SYLLABLES = {
    "aa": "ka ro mi tu sen la vo ne shi da".split(),
    "bb": "gru pf schl ä ach ung ber keit zw ö".split(),
    "cc": "жи ра по сть ни ко ве ду мы ша".split(),
}


def generate_text(seed, n_words: int, lang: str = "aa") -> str:
    """Generate text in a synthetic language. About a third of the words are one-syllable stop words."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 3, 4]))) for _ in range(n_words)
    )


def replace_words(text: str, positions, prefix: str = "x") -> str:
    return " ".join(
        f"{prefix}{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def documents(spark, texts, lang="aa"):
    """Create a documents DataFrame, using each text's index as its doc_id."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, lang, "web", None) for doc_id, text in enumerate(texts)],
    )


ORDINARY = generate_text("ordinary", 80)
VERY_LONG = generate_text("long", 400_000)
EDGE_CASE_DOCUMENTS = [
    (1, None, None, None, None),
    (2, "", "aa", "web", 0),
    (3, " \t\n", "aa", None, 3),
    (4, ORDINARY, "aa", "web", 1),
    (4, ORDINARY, "aa", "web", 1),
    (4, generate_text("same id", 80), None, "web", None),
    (None, generate_text("no id", 80), "aa", "web", None),
    (None, None, None, None, None),
    (-(2**63), VERY_LONG, "aa", "web", None),
    (2**63 - 1, "\N{GRINNING FACE}\0 İ\N{NO-BREAK SPACE}ß", "", "", -1),
]
