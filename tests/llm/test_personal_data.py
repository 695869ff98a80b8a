"""Pattern matches against plain regular expressions, and other spellings that only the model knows."""

import random
import re

from reconcile.llm.personal_data import digest, find, fit, luhn, pattern_spans


def brute_force(text):
    spans = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(spans)


def test_patterns_equal_plain_search():
    rng = random.Random(15)
    # Made-up fragments of addresses and numbers.
    pieces = ["a", "b.c", "@", "x.org", ".", "-", " ", "+", "1", "255", "0007", "4111111111111111", "(555)", "é", "%", "12 34", "\n", "9.8.7.6"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        assert pattern_spans(text) == brute_force(text), repr(text)
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def made_up_documents():
    """Invented people; no number or address is real."""
    rng = random.Random(16)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    out = []
    for i in range(200):
        phone = f"+1 ({rng.randint(200, 999)}) 555-{digits(4)}"
        out.append((i, f"write to u{digits(2)}@mail{i % 9}.example.com or call {phone} from 10.{i}.7.9 today", "x"))
    return out


def test_model_adds_other_spellings_and_no_plain_numbers(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, spans string")
    model = fit(docs)
    new = [(1, "call (415) 555-0134 now", "x"), (2, "in 2024 we sold 1,234 units at 10:30", "x"), (3, "call 415-555-0199.", "x"), (4, None, "x"), (None, "", "x"), (5, "version 1.2.3 of 2023-10-11", "x")]
    got = {r.doc_id: r for r in digest(find(spark.createDataFrame(new, docs.schema), model)).collect()}
    assert got[1].spans == "phone:5:19" and got[3].spans == "phone:5:17"
    assert got[2].spans == got[4].spans == got[None].spans == got[5].spans == ""
    assert got[1].n_phone == 0
    assert find(docs.limit(0)).count() == 0


def test_model_learns_from_rare_matches(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, spans string").select("doc_id", "text")
    plain = spark.range(1000, 201_000).selectExpr("id as doc_id", "concat('order ', id, ' is on its way') as text")
    new = spark.createDataFrame([(1, "call (415) 555-0134 now")], docs.schema)
    assert [r.spans for r in digest(find(new, fit(plain.union(docs)))).collect()] == ["phone:5:19"]


def test_long_words_are_searched_in_pieces(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, spans string")
    # Made-up records; the numbers belong to nobody.
    filler = '"note":"' + "nothing-to-see-" * 8 + '"'
    long = [
        f'{{{filler},"phone":"415-555-0199",{filler}}}',
        f'{{{filler},"phone":"(415) 555-0134",{filler}}}',
        "https://example.com/find?" + "page=next&" * 10 + "call=415-555-0199&sort=up",
        "今天天气很好" * 15 + "请致电415-555-0199联系我们" + "谢谢" * 9,
    ]
    new = spark.createDataFrame([(i, t, "x") for i, t in enumerate(long)], docs.schema)
    got = {r.doc_id: r.spans for r in digest(find(new, fit(docs))).collect()}
    for i, text in enumerate(long):
        number = "(415) 555-0134" if i == 1 else "415-555-0199"
        assert got[i] == f"phone:{text.index(number)}:{text.index(number) + len(number)}"
