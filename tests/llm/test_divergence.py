import re
from collections import Counter, defaultdict

import pytest

from conftest import tables
from streetlake.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def _audit(rows, least_docs, top):
    """Term by term and source by source, as the report is defined."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()

    def share(n, total, size):
        return 1 + 1_000_000_000 * (n + 5) // (total + 5 * size)

    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        of = {s: c for (g, s), c in counts.items() if g == lang}
        whole = sum(of.values(), Counter())
        sums = {s: sum(c[t] for t in kept) for s, c in of.items()}
        shares = {s: {t: share(c[t], sums[s], len(kept)) for t in kept} for s, c in of.items()}
        usual = {t: share(whole[t], sum(sums.values()), len(kept)) for t in kept}
        for s, c in of.items():
            pairs = [(sum(abs(shares[s][t] - shares[o][t]) for t in kept), o) for o in of if o != s]
            terms = [(shares[s][t] - usual[t], t) for t in kept if c[t] and shares[s][t] > usual[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found = sorted(found, key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, value, k + 1) for k, (value, item) in enumerate(found) if part == "pair" or k < top}
    return out


@pytest.mark.parametrize("folder,least_docs,digest_bits", [("odd", 30, 64), ("odd", 3, 8), ("sf0.01", 5, 64)])
def test_report_matches_a_plain_count(spark, folder, least_docs, digest_bits):
    """Eight-bit digests make many terms share one, so that they have to be told apart by text."""
    docs = spark.read.parquet(tables(folder) + "/documents.parquet")
    got = divergence.audit(docs, least_docs=least_docs, digest_bits=digest_bits).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == _audit([tuple(r) for r in docs.select("lang", "source", "text").collect()], least_docs, 50)


def test_odd_rows_and_flushed_counts(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD", 3)
    # Made up for the test: nulls, ties, a source without terms, a language without common terms, clashing columns.
    rows = [("x", "a", "É é B b 1c"), ("x", "a", "É é B b 1c"), ("x", "b", "b É"), ("x", "b", None), ("x", None, "12 !"), (None, "a", "q"),
            (None, None, None), ("y", "a", "only"), ("x", "a", "b " * 5000)]
    docs = spark.createDataFrame([(*r, 1, "k") for r in rows], "lang string, source string, text string, digest int, term string")
    for least, top in ((2, 50), (1, 1), (100, 50)):
        got = divergence.audit(docs, least_docs=least, top=top).collect()
        assert {tuple(r) for r in got} == _audit(rows, least, top)
    assert divergence.audit(docs.limit(0)).count() == 0
