"""The source audit against a plain count of all terms."""

import re
from collections import Counter, defaultdict

import pytest

from statloom.llm.divergence import audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, size int, terms string"


def plain(rows, least_docs, top):
    """Every row of the audit, from dictionaries."""
    counts, docs, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        found = TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        langs[lang].add(source)
        counts[lang, source].update(found)
        counts[lang].update(found)
        docs[lang].update(set(found))
    out = set()
    for lang, sources in langs.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def share(group, term):
            size = sum(counts[group][t] for t in kept)
            return 1 + 1_000_000_000 * (counts[group][term] + 5) // (size + 5 * len(kept))

        for source in sources:
            pairs = [(sum(abs(share((lang, source), t) - share((lang, other), t)) for t in kept), other)
                     for other in sources - {source}]
            terms = [(share((lang, source), t) - share(lang, t), t) for t in kept if counts[lang, source][t]]
            terms = sorted(((v, t) for v, t in terms if v > 0), key=lambda x: (-x[0], x[1].encode()))[:top]
            for part, items in (("pair", sorted(pairs, key=lambda x: (-x[0], x[1].encode()))), ("term", terms)):
                out |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(items)}
    return out


def rows():
    words = ["the", "The", "of", "été", "naïve", "x1y", "straße", "ÉTÉ", "a-b", "data", "kappa", "zeta"]
    out = []
    for i in range(60):
        text = " ".join(words[(i * j + j) % len(words)] for j in range(i % 9)) + ("\n" + words[i % 12]) * (i % 4)
        out.append((i, text, ["en", "fr", None][i % 7 % 3], ["web", "books", "", None, "mail"][i % 5], i, "t"))
    return out + [out[8], out[8], (99, None, "de", "web", None, None), (98, "", "de", "mail", 1, None),
                  (97, "word " * 3000, "en", "web", 1, None), (96, "of" * 40_000, "en", "web", 1, None)]


@pytest.mark.parametrize("bits", [64, 3])
def test_audit_equals_a_plain_count(spark, bits):
    """Digests of three bits make nearly all terms collide, so that they are told apart by text."""
    found = audit(spark.createDataFrame(rows(), SCHEMA), least_docs=4, top=3, bits=bits).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain(rows(), 4, 3)


def test_no_documents_give_no_rows(spark):
    assert audit(spark.createDataFrame([], SCHEMA)).isEmpty()
