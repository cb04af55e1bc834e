from random import Random

from airspark.llm.line_dedup import remove_repeated_passages

from tests.llm.conftest import ODD_TEXTS

PASSAGE = [f"line {i} of a passage that many documents share" for i in range(30)]


def test_shared_passages_stay_once(docs):
    own = lambda d, n: [f"document {d} says {i}" for i in range(n)]
    rows = [(d, "\n".join(own(d, d) + PASSAGE + own(-d, 5))) for d in range(1, 9)]
    got = {r["doc_id"]: r for r in remove_repeated_passages(docs(rows)).collect()}
    assert got[1]["text"] == rows[0][1] and got[1]["removed_bytes"] == 0
    for d in range(2, 9):
        left = got[d]["text"].split("\n")
        assert left == own(d, d) + own(-d, 5)
        assert len(rows[d - 1][1].encode()) - len(got[d]["text"].encode()) == got[d]["removed_bytes"]


def test_passages_go_from_the_least_number_of_words(docs):
    long, short = " ".join(f"word{i}" for i in range(30)), " ".join(f"word{i}" for i in range(29))
    shared = [PASSAGE[:4], PASSAGE[4:9], ["a b c d e " * 3, "", "f g h i j " * 3], [long], ["else:", "pass", "return None"], [short]]
    rows = [(10 * k + d, "\n".join([f"text {k} before {d}", *lines, f"text {k} after {d}"])) for k, lines in enumerate(shared) for d in (1, 2)]
    rows += [(103, "\n".join(["r " * 15] * 3)), (104, "\n".join(["q " * 15] * 5))]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(docs(rows)).collect()}
    for k in range(len(shared)):
        assert got[10 * k + 1] == dict(rows)[10 * k + 1]
        assert got[10 * k + 2] == (f"text {k} before 2\ntext {k} after 2" if k < 4 else dict(rows)[10 * k + 2])
    assert got[103] == dict(rows)[103] and got[104].count("q") == 30


def test_overlapping_passages_are_not_lost(docs):
    lines = {c: f"{c} {c} {c}" for c in "wxyz"}
    rows = [(i, "\n".join(lines[c] for c in text)) for i, text in enumerate(["yz", "xyz", "xyw"])]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(docs(rows), least_words=6).collect()}
    assert got == {0: rows[0][1], 1: lines["x"] + "\n", 2: rows[2][1]}


def test_whatever_goes_still_stands_somewhere(docs):
    random = Random(5)
    texts = ["".join(random.sample("abcdefghijklmnop", random.randint(2, 9))) for _ in range(300)]
    rows = [(i, "\n".join(f"{c} {c} {c}" for c in text)) for i, text in enumerate(texts)]
    left = {r["doc_id"]: (r["text"] or "")[::6] for r in remove_repeated_passages(docs(rows), least_words=6).collect()}
    removed = 0
    for i, text in enumerate(texts):
        gone = [c not in left[i] for c in text]
        assert left[i] == "".join(c for c in text if c in left[i])
        if text in texts[:i]:
            assert left[i] == ""
            continue
        removed += sum(gone)
        # Each line that went belongs to two or more that an earlier text still has side by side.
        for at in range(len(text)):
            around = [text[k:k + 2] for k in (at - 1, at) if k >= 0 and k + 2 <= len(text) and all(gone[k:k + 2])]
            assert not gone[at] or any(pair in left[j] and pair in texts[j] for pair in around for j in range(i))
    assert removed > 100


def test_copies_single_lines_and_odd_texts(docs):
    text = "\n".join(PASSAGE)
    rows = [(5, text), (3, text), (None, text), *enumerate(ODD_TEXTS, 10), (40, "same\nbut not the rest"), (41, "é\n\n\n\n")]
    odd = ["" if text and text.strip() and text in ODD_TEXTS[:i] else text for i, text in enumerate(ODD_TEXTS)]
    got = {(r["doc_id"], r["text"]) for r in remove_repeated_passages(docs(rows)).collect()}
    assert got == {(5, ""), (3, text), (None, ""), *enumerate(odd, 10), (40, "same\nbut not the rest"), (41, "é\n\n\n\n")}
    assert remove_repeated_passages(docs([])).collect() == []


def test_copies_of_many_texts_end_empty(docs):
    texts = ["\n" * (n % 3) + "\n".join(f"text {n} line {i}" for i in range(2 + n % 7)) + "\n" * (n % 4) for n in range(80)]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(docs([*enumerate(texts), *enumerate(texts, 100)])).collect()}
    assert got == {**dict(enumerate(texts)), **{100 + n: "" for n in range(80)}}


def test_clashing_columns_pass_through(docs):
    df = docs([(1, "a\nb")]).selectExpr("*", "'x' as hash", "2 as start", "3 as body", "4 as key")
    assert remove_repeated_passages(df).select("hash", "start", "body", "key").first() == ("x", 2, 3, 4)


def test_cuts_are_not_broadcast(docs, capsys):
    rows = [(d, "\n".join([f"document {d}", *PASSAGE])) for d in (1, 2)]
    remove_repeated_passages(docs(rows)).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "BroadcastHashJoin" not in plan
