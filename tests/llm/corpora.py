"""Small synthetic test corpora, including deliberate edge cases."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tracktill.scratch import create_local_dataframe

SYLLABLES = {
    "en": "th er on an ing ed st wh ly ble".split(),
    "de": "sch ung keit ch ü ä ber pf tz ein".split(),
    "ru": "ра то ни ско ве ли ов ен ща ый".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "12 345 !!!",
    "one",
    "It's  we'll\n\n they're 'd ''s <|endoftext|> x  <|endoftext|>'ve",
    "naïve CAFÉ é 😀 漢字　　かな \x00\x1c\x85 ½",
    "a" * 5001,
]

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = "id size score ids key row arc point rnk count shard slot label word language statistics"


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    def generate_word() -> str:
        punctuation = rng.choices(["", ",", ".", ".\n"], [20, 2, 2, 1])[0]
        return (
            "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) + punctuation
        )

    return " ".join(generate_word() for _ in range(num_words))


def generate_long_text(language: str = "en") -> str:
    """Generate a text that exceeds the batch size tasks use to process texts."""
    return generate_text(random.Random(99), 180_000, language)


def extract_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def documents(spark, rows) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    column_names = [*CONFLICTING_COLUMNS.split(), "dotted.name"]
    return df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in column_names}
    )
