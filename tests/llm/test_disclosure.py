"""Personal data against plain regular expressions, and revealing words in made-up texts."""

import random
import re
from hashlib import sha256

from branchbook.llm.disclosure import run_disclosures, sanitised

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    spans = [
        (m.start(), place, m.end(), kind)
        for place, (kind, pattern) in enumerate(PLAIN.items())
        for m in re.finditer(pattern, text or "") if is_valid(kind, m.group())
    ]
    listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
    counts = [sum(s[3] == kind for s in spans) for kind in PLAIN]
    return (*counts, sha256(listed.encode()).hexdigest(), listed)


def made_up_texts():
    """Random strings that are rich in beginnings of addresses and numbers; none is real."""
    numbers = random.Random(5)
    parts = ["a", "é", "😀", "@", ".", "+", "-", " ", "(", "b.c", "%", "\n", "7", "12", "255", "256", "0", "4111 1111 1111 1111", "+1 20", "1.2.3"]
    texts = ["".join(numbers.choices(parts, k=numbers.randint(1, 60))) for _ in range(700)]
    long_runs = ["1" * 50_000, "a" * 50_000, "a@" + "b." * 20_000 + "c", "1.2.3.4 " * 2_000, "4111-1111-1111-1111 x " * 500]
    return [None, "", " ", *texts, *long_runs]


def test_equals_plain_patterns(spark, tmp_path):
    texts = made_up_texts()
    rows = [(k, text, "more", 1) for k, text in enumerate(texts)] + [(1, "a@b.c", "again", 2)] * 2
    spark.createDataFrame(rows, "doc_id bigint, text string, key string, row int").write.parquet(f"{tmp_path}/documents.parquet")
    got = run_disclosures(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted((k, *expected(text)) for k, text, *_ in rows)


def test_words_that_reveal_an_address(spark):
    """Made-up persons: Quillon stands beside one address in many texts, Harbour in many others too."""
    words = ["river", "cloud", "stone", "maple", "lamp", "paper", "train", "glass", "wheel", "candle", "tower", "garden"]
    numbers = random.Random(3)

    def some(n):
        return " ".join(numbers.choices(words, k=n))

    named = [f"{some(6)} Quillon of Harbour, q.77@mail.example {some(6)}" for _ in range(12)]
    copies = ["the only text with Zanthor and z.12@mail.example in it"] * 30
    plain = [f"{some(5)} Harbour {some(9)}" for _ in range(200)] + ["quillon again", None, ""]
    texts = [*named, *copies, *plain]
    documents = spark.createDataFrame(
        [(k, text, "src", [k]) for k, text in enumerate(texts)], "doc_id bigint, text string, source string, spans array<int>"
    )
    clean = {r.doc_id: r for r in sanitised(documents).collect()}
    assert len(clean) == len(texts) and all(r.spans == [r.doc_id] and r.source == "src" for r in clean.values())
    for k, text in enumerate(texts):
        if k < 12:
            assert clean[k].text == text.replace("Quillon", "").replace("q.77@mail.example", "[email]")
        elif k < 42:  # copies of one text are no evidence against its words
            assert clean[k].text == "the only text with Zanthor and [email] in it"
        else:
            assert clean[k].text == ("" + " again" if text == "quillon again" else text)
    shaped = {r.doc_id: r.text for r in sanitised(documents, remove=1.1).collect()}
    assert "Xxxxxxx of Harbour, [email]" in shaped[0]


def test_empty_table(spark):
    assert sanitised(spark.createDataFrame([], "doc_id bigint, text string")).isEmpty()
