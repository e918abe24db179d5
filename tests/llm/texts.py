"""Made-up documents for the tests, and plain definitions of words and shingles."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def documents(seed: int = 1, n: int = 120) -> list[tuple]:
    """Invented prose with copies, near copies, shared passages, repeated lines and odd rows."""
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choice("abcdefghijklmnopqrstuvwxyzäß") for _ in range(rnd.randint(2, 9))) for _ in range(400)]
    sentence = lambda k: " ".join(rnd.choice(vocabulary) for _ in range(k))
    passages = [sentence(k) for k in (20, 21, 55, 80)]
    lines = [sentence(k) for k in (3, 5, 9, 14)]
    texts: list[str | None] = []
    for _ in range(n):
        kind = rnd.randrange(8)
        if kind == 0 and texts:
            texts.append(rnd.choice(texts))
        elif kind == 1 and texts:
            some = words(rnd.choice(texts))
            if some:
                some[rnd.randrange(len(some))] = "changed"
            texts.append(" ".join(some))
        elif kind == 2:
            texts.append(f"{sentence(rnd.randint(0, 30))} {rnd.choice(passages)}\n{sentence(rnd.randint(1, 30))}")
        elif kind == 3:
            texts.append("\n".join(rnd.choice([*lines, sentence(8), "", "  "]) for _ in range(rnd.randint(1, 12))))
        else:
            texts.append(sentence(rnd.randint(1, 150)))
    # Odd ones: nothing, white space of all kinds, one word, long runs, other alphabets, symbols.
    texts += [None, None, "", " \t\n\x0b\x0c\r ", "one", "a b", " ", "x " * 500, "ab " * 60 + "\n" + "ab " * 60, "日本語 の 文章 " * 9, "# * $ % & | < > " * 10, passages[3] + " " + passages[3]]
    texts.append(" ".join([sentence(6000), passages[2], sentence(6000), passages[2]]))
    rows = [(i * 3 + 1, t, rnd.choice(["en", "de", None]), rnd.choice(["web", "web", "web", "books", None]), len(t or "")) for i, t in enumerate(texts)]
    rnd.shuffle(rows)
    return rows


def with_clashing_columns(df):
    """The same table with further columns, named like those that operators make themselves."""
    from pyspark.sql import functions as F

    for name in ("key", "keys", "hash", "s", "d", "k", "g", "at", "size", "fingerprint", "component_id", "copies", "n_words", "kept", "later", "copy", "block", "group"):
        df = df.withColumn(name, F.lit("other"))
    return df
