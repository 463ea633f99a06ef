"""Made-up documents: invented words, with copies, near copies and odd rows."""

import random

DOCS = "doc_id long, text string, source string, n long, component long"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeilmnorstué", k=rng.randint(2, 8))) for _ in range(n)]


def documents() -> list[tuple]:
    """Rows with extra columns whose names operators also use."""
    base, passage = words(1, 120), " ".join(words(2, 60))
    texts = [" ".join(base), " ".join(base).upper(), "  " + " \n".join(base), None, "", " \t ", "one two", "One  TWO", "x"]
    for i in range(12):
        near = list(base)
        near[7 * i % 120] = f"edit{i}"
        texts.append(" ".join(near))
    texts += [" ".join(words(10 + i, 30)) + " " + passage + " " + " ".join(words(40 + i, 30)) for i in range(5)]
    texts += ["ab " * 400, " ".join(words(99, 6000)), "日本語 テスト　あ <|endoftext|> it's\t\tok"]
    rows = [(i, t, "s", 1, 0) for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[3]]
