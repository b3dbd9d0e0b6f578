"""Small made-up documents that hold the odd cases every corpus operator must take."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, block string, bucket int, row string"


def documents(seed=3, n=60):
    """Random texts with copies, near copies, shared passages, NULLs, empty and long texts.

    The columns `block`, `bucket` and `row` have names that operators may use themselves.
    """
    chance = random.Random(seed)
    vocabulary = [chance.choice(["zu", "né", "dog", "ß", "a", "42", "über", "x#"]) + str(i % 40) for i in range(400)]
    passage = " ".join(chance.choices(vocabulary, k=40))
    texts = []
    for i in range(n):
        words = chance.choices(vocabulary, k=chance.choice([3, 20, 80, 200]))
        if i % 4 == 0:
            words[len(words) // 2 : len(words) // 2] = passage.split()[: chance.choice([11, 13, 25, 40])]
        texts.append("".join(word + chance.choice([" ", " ", " ", "  ", ". ", "\n", "\t"]) for word in words))
    texts += texts[5:12] + [texts[9].replace("dog", "cat", 1), passage * 60]
    texts += [None, "", " \n\t ", "one", "one", "aaaa" * 200, "aaaa" * 150, "\n\n", "end\n"]
    rows = [(i * 3, text, chance.choice(["h1", "h2", None]), "b", i, "r") for i, text in enumerate(texts)]
    chance.shuffle(rows)
    return rows


def words(text):
    return WORD.findall(text or "")


def by_id(frame):
    rows = frame.collect()
    found = {row["doc_id"]: row for row in rows}
    assert len(found) == len(rows)
    return found
