"""Base figures, boilerplate lines and depleted documents."""

import random
import re

from wardflow.llm import line_quality


def prose(rng, words):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(words))


def slow_facts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    threes = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, t in enumerate(threes) if threes.count(t) > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


def test_base_figures():
    rng = random.Random(1)
    texts = ["", " \n\n", "a", "a a a a", "x y z é\x0bq\x1cw", "A b\nA b\n A b\nc$ *d|"]
    texts += ["".join(rng.choice(["a", "b", "é", " ", " ", "\n", "#"]) for _ in range(rng.randint(0, 120))) for _ in range(300)]
    for text in texts:
        assert line_quality.facts(text)[:5] == slow_facts(text)


def corpus(rng):
    """Made-up hosts: one with a footer on every page, one with many copies of a page."""
    footer = "\n".join(f"{prose(rng, 5)} 2024" for _ in range(10))
    rows = [(i, f"{prose(rng, 70)}\n{footer.replace('2024', str(i))}", "news") for i in range(30)]
    rows += [(100 + i, f"{prose(rng, 10)}\n{footer}", "news") for i in range(3)]
    page = [prose(rng, 20) for _ in range(8)]
    rows += [(200 + i, "\n".join(page), "copies") for i in range(30)]
    rows += [(300, prose(rng, 60) + f"\n{footer}", None), (301, None, "news"), (302, "", None), (None, prose(rng, 55), "news")]
    return rows + [rows[0]]


def test_boilerplate_and_depleted_documents(spark):
    rows = corpus(random.Random(2))
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, source string, kept boolean")
    got = {r.doc_id: r for r in line_quality.judged(docs, max_documents=10).collect()}
    assert {k for k, r in got.items() if r.kept} == {*range(30), *range(200, 230), 300, None}
    assert all(got[i].n_common_words == 60 for i in range(30))
    assert not got[101].base_failed and got[101].n_common_words == 60
    assert got[300].n_common_words == 0
    kept = line_quality.passing(docs, max_documents=10)
    assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts[5] == rows[5][1].split("\n")[0] and texts[205] == rows[38][1] and len(texts) == 62


def test_large_footer_on_different_pages(spark):
    """Made-up pages that are mostly footer are different documents all the same."""
    rng = random.Random(3)
    footer = "\n".join(prose(rng, 17) for _ in range(10))
    rows = [(i, f"{prose(rng, 30)}\n{footer}", "news") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = line_quality.judged(docs, max_documents=30).collect()
    assert len(got) == 40 and all(r.n_common_words == 170 and not r.kept for r in got)


def slow_verdicts(rows, limit):
    """Which documents are kept, counting the different texts of a host that hold a line."""
    def lines(text):
        return [" ".join(re.sub("[0-9]+", "0", x.lower()).split()) for x in (text or "").split("\n")]
    holders = {}
    for _, text, host in rows:
        for line in filter(None, lines(text)):
            holders.setdefault((host, line), set()).add(text)
    out = {}
    for doc_id, text, host in rows:
        words, *_, repeated = slow_facts(text or "")
        lost = sum(len(x.split()) for x in lines(text) if len(holders.get((host, x), ())) > limit)
        out[doc_id] = words >= 50 and repeated <= 0.5 * words and words - lost >= 0.3 * words, lost
    return out


def test_verdicts_on_documents_of_shared_lines_alone(spark):
    """Made-up documents: choices of common lines, changed copies, exact copies, and pages with a footer."""
    rng = random.Random(4)
    common = [prose(rng, 6) for _ in range(30)]
    rows = [(i, "\n".join(rng.sample(common, 12)), "news") for i in range(60)]
    rows += [(100 + i, f"{prose(rng, 20 * (i % 6))}\n" + "\n".join(common[:8]), rng.choice(["news", "", None])) for i in range(80)]
    page = "\n".join(prose(rng, 20) for _ in range(4))
    rows += [(200 + i, page, "copies") for i in range(40)] + [(300 + i, f"{page}\n{prose(rng, 1)}", "changed") for i in range(40)]
    wanted = slow_verdicts(rows, 15)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.kept, r.n_common_words) for r in line_quality.judged(docs, max_documents=15).collect()}
    assert got == wanted
    assert not any(got[i][0] for i in range(60)) and got[200] == (True, 0) and not got[300][0]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert line_quality.judged(docs).count() == 0 and line_quality.passing(docs).count() == 0
