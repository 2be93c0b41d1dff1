"""Small document tables, made up for the tests."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_hit string, lang_pred int"


def odd_documents() -> list[tuple]:
    """Null, empty and blank texts, one very long one, repeated texts and odd white space."""
    texts = [None, "", " \n\t ", "One.", "one.", "a  b\r\nc", "x\u00a0y é́ 0 00 <|endoftext|>", "w " * 30_000 + "end", "!!! ??? 123", "Un café, s'il vous plaît.\nDon't!"]
    texts += ["a\n\nb\tc", "a  b\tc", "a\n\n\nb\tc\td", "a \t b\tc"]  # as many surplus blanks or line breaks as tabs
    texts += ["İstanbul and İzmir", "one <|endoftext|> two", "half <|end", "soft\u00adhyphen here"]
    return [(i * 7, t, None if i % 3 else "en", None, "clash", i) for i, t in enumerate(texts + texts[3:5])]


def edited_copies(seed: int = 1) -> list[tuple]:
    """Short and longer texts, each in several copies with words changed, added or lost."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(2000)]
    shared = rng.choices(words, k=50)
    rows = []
    for size in [1, 2, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 18, 20, 24, 30, 60] * 3:
        base = rng.choices(words, k=size)
        for _ in range(6):
            own = list(base)
            for _ in range(rng.choice([0, 1, 1, 2])):
                at = rng.choice([0, len(own) - 1, rng.randrange(len(own))])
                own[at : at + rng.choice([0, 1])] = [rng.choice(words)]
            rows.append(" ".join(own + (shared if rng.random() < 0.2 else [])))
    return [(i, t, "en", "s", None, None) for i, t in enumerate(rows)]
