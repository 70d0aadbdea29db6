"""Host rules against plain readings of made-up texts."""

import random
import re

from natalis.llm.host_rules import MAX_HOST_RATE, apply_host_rules


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_measures_and_verdicts(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join(rng.choice("abcdefgé") + str(rng.randrange(400)) for _ in range(n))
    menu = "home | about\nhome | about\n"
    rows = [(i, prose(80), "good.example") for i in range(40)]
    rows += [(100 + i, menu * 3 + prose(80) if i % 8 else prose(80), "bad.example") for i in range(40)]
    rows += [(200 + i, " ".join(["#$%"] * 20) + " " + prose(60), None) for i in range(40)]
    rows += [(300, prose(10), "good.example"), (301, "one two three " * 40, "good.example"), (302, None, "good.example"),
             (303, prose(80), "new.example")]
    found = {r.doc_id: r for r in apply_host_rules(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    for doc_id, text, _ in rows:
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert all(found[i].kept for i in range(40)) and found[303].kept
    assert not any(found[i].kept for i in (300, 301, 302))
    # Sound documents go with a host whose documents mostly fail, one without a name included.
    assert not found[100].base_failed and not found[100].kept
    assert found[100].repeats_lines_rate > MAX_HOST_RATE and not found[200].kept
    # A host with one document is judged by it and by what hosts are like, so its rate is no zero.
    assert 0 < found[303].repeats_lines_rate < MAX_HOST_RATE
