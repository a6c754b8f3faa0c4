"""Small documents with odd rows, made up for these tests, and a plain vocabulary file."""

import os
import random

import pytest

WORDS = "the of and river stone quiet lamp over under seven walk green paper idea north sound glass early".split()


def prose(seed, n):
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + rng.choice(["", "", "s", "er"]) for _ in range(n)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(words))


@pytest.fixture(scope="session")
def docs(spark):
    """Copies, near copies, null and empty texts, a very long text, no id, repeated rows, and columns named like inner ones."""
    long_text = prose(1, 400)
    texts = {
        1: long_text, 2: long_text, 3: long_text.replace("river", "River", 1), 4: prose(2, 60), 5: "", 6: None, 7: "one",
        8: "Ünïcode ÀB ßtraße " + prose(3, 30), 9: prose(4, 30) + " " + prose(2, 60), 10: "a " * 5, 11: prose(5, 20_000), 12: "\n \t",
        13: "x" * 30_000, 14: long_text + " tail", None: prose(2, 60),
    }
    rows = [(i, t, "en", None if i == 4 else "src", None, "k", 1, 2.0) for i, t in texts.items()]
    rows.append(rows[3])
    schema = "doc_id long, text string, lang string, source string, n_chars long, key string, spans int, score double"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
