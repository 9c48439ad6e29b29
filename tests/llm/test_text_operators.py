"""The text operators against plain versions, on rows made up for the tests: nulls, empty and repeated rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hitparade.llm import (
    archive, leaks, line_rules, near_copies, personal_data, repeats, reputation, subwords,
)
from hitparade.llm.shingles import find_words, hash_words, text_bytes

WORD = r"[^\x20\x09-\x0D]+"


def docs_of(spark, texts, extra=""):
    rows = [(i, t) + ((("x",)) if extra else ()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + (f", {extra} string" if extra else ""))


def prose(rng, n, words=4000):
    return [f"w{rng.randrange(words)}" for _ in range(n)]


def test_line_measures_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = [None, "", "a b a b a b", "x\n\nx\r\nx"] + [
        "".join(rng.choice(["a ", "b ", "é\t", "\n", "# ", "c\x0b", "a b c "]) for _ in range(rng.randrange(200))) for _ in range(100)]
    out = {r.doc_id: r for r in line_rules.clean_lines(docs_of(spark, texts, extra="kept")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(WORD, text or "")
        grams = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        seen = Counter(grams)
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        repeated = {k + j for k, g in enumerate(grams) if seen[g] > 1 for j in range(3)}
        got = out[i]
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == (
            len(words), sum(map(len, words)), (text or "").count("#"), len(lines) - len(set(lines)), len(repeated))


def test_failing_lines_go_and_noisy_documents_are_rejected(spark):
    rng = random.Random(2)
    good = " ".join(prose(rng, 80)) + "."
    texts = [good + "\nHome | About | News | Contact", " | ".join(prose(rng, 80)), "!! ".join(prose(rng, 80)), good]
    out = {r.doc_id: r for r in line_rules.clean_lines(docs_of(spark, texts)).collect()}
    assert [out[i].kept for i in range(4)] == [True, False, False, True]
    assert out[0].clean_text == good


def test_phrases_inside_words_condemn_no_line(spark):
    clean = ["She studied design in Milan.", "He wrote about it on his blog in May.", "The catalog in print costs more."]
    text = "\n".join([*clean, "Sign in to go on", "Please log in.", "(Read more)"])
    assert line_rules.clean_lines(docs_of(spark, [text])).first().clean_text == "\n".join(clean)


def test_near_copies_share_a_class(spark):
    rng = random.Random(3)
    base = [prose(rng, 200) for _ in range(20)]
    texts = [" ".join(w) for w in base]
    for i, w in enumerate(base):
        for k in range(3):
            copy = list(w)
            copy[rng.randrange(200)] = f"changed{k}"
            texts.append(" ".join(copy))
    texts += [texts[0], None, "", "one two"]
    out = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs_of(spark, texts, extra="class_id")).collect()}
    assert [out[20 + i] for i in range(60)] == [i // 3 for i in range(60)]
    assert out[80] == 0 and out[81] == out[82] == 81 and out[83] == 83
    assert near_copies.near_copy_classes(docs_of(spark, texts).limit(0)).count() == 0


def test_copies_are_found_among_texts_of_one_template(spark):
    rng = random.Random(13)
    template, texts = prose(rng, 504), []
    for _ in range(60):  # copies are 0.815 similar, other texts of the template 0.78
        shared = prose(rng, 12)
        texts += [" ".join(template + shared + prose(rng, 58)) for _ in range(2)]
    out = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs_of(spark, texts)).collect()}
    assert [out[i] for i in range(120)] == [i // 2 * 2 for i in range(120)]


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(4)
    elements = rng.integers(1, 2**63, 300, dtype=np.uint64)
    text = np.repeat([0, 1], [250, 250])
    both = np.concatenate([elements[:250], elements[50:]])
    slots = near_copies.first_arrivals(both, np.ones(500), text, 2, 4000)
    assert abs((slots[0] == slots[1]).mean() - 200 / 300) < 0.03


def test_repeated_lines_hide_no_copy():
    rng = random.Random(14)
    line, rest = " ".join(prose(rng, 24)), " ".join(prose(rng, 180))
    texts = [None, f"{line}\n{rest}", "\n".join([line] * 40 + [rest]), "", "one two"]
    bands, slots = near_copies._sign(pa.array(texts))
    assert [len(x or ()) // near_copies.BANDS for x in bands.to_pylist()] == [0, 1, 2, 0, 1] and bands.null_count == 2
    once, often = (np.frombuffer(slots[i].as_py(), np.uint8) for i in (1, 2))
    assert (once == often).mean() > near_copies.SIMILARITY and set(bands[1].as_py()) & set(bands[2].as_py())


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(5)
    items = [prose(rng, rng.choice([12, 40, 65])) for _ in range(40)]
    texts = []
    for w in items:
        w = list(w)
        for _ in range(len(w) // 10):
            w[rng.randrange(len(w))] = "edited"
        texts.append(" ".join(prose(rng, 30) + w + prose(rng, 30)))
    texts += [" ".join(prose(rng, 200)), None, ""]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(99, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs_of(spark, texts), bench).collect()}
    assert found == {(i, i) for i in range(40)}


def test_texts_with_few_known_word_pairs_hold_no_item():
    rng = random.Random(15)
    item = prose(rng, 16)
    index = leaks.ItemIndex([1], [" ".join(item)])
    for n in range(10):  # known pairs of the whole batch
        data, offsets = text_bytes(pa.array([" ".join(item[:n + 1]), "other words"]))
        starts, ends, firsts = find_words(data, offsets)
        assert list(index.search(hash_words(data, starts, ends), firsts)) == []


def test_edit_distance_matches_the_table():
    rng = random.Random(6)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(lo, 15))] for lo in (1, 0))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a):
            new = [i + 1]
            for j, y in enumerate(b):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
            row = new
        assert leaks.least_edits(np.array(a, np.uint64), np.array(b, np.uint64))[0] == min(row)


def test_repeated_bytes_match_a_plain_search(spark):
    rng = random.Random(7)
    parts = ["".join(rng.choice("abcdé fgh") for _ in range(rng.choice([390, 401, 450, 1500]))) for _ in range(8)]
    texts = ["".join(rng.choice(parts)[rng.randrange(40):] + "".join(rng.choice("xyz ") for _ in range(rng.randrange(600)))
                     for _ in range(rng.randrange(4))) for _ in range(60)] + [None, "", "a" * 399, "b" * 400, "c" * 401, parts[3], parts[3]]
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + 400] for b in data for i in range(len(b) - 399))
    out = {r.doc_id: r for r in repeats.remove_repeats(docs_of(spark, texts)).collect()}
    for i, b in enumerate(data):
        gone = bytearray(len(b))
        for k in range(len(b) - 399):
            if seen[b[k:k + 400]] > 1:
                gone[k:k + 400] = b"\1" * 400
        kept = bytes(x for x, g in zip(b, gone) if not g)
        assert (out[i].n_removed, out[i].n_spans, out[i].kept_sha256) == (
            sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_encoding_equals_whole_encoding(spark, name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    texts = ["", None, " ", "It's <|endoftext|> x " * 300, "x" * 50_000, "日本語 " * 3000, "é  \x85 c\n" * 400]
    for row in subwords.encode_texts(docs_of(spark, texts), path).collect():
        ids = plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids
        assert row.decoded == plain.decode(ids, skip_special_tokens=False)


def test_personal_data_is_found_and_masked(spark):
    # Made-up addresses, numbers and credentials.
    texts = ["write a.b@c.de, or call +1 (555) 123-4567 é 10.0.0.1", "card 4111 1111 1111 1111 and 4111 1111 1111 1112", None, "",
             "nothing here 256.1.1.1"] + [f"the password={h}d1e2f3a4b5 is" for h in range(100000, 100040)]
    found = personal_data.find_personal_data(docs_of(spark, texts))
    out = {r.doc_id: r for r in found.select("doc_id", personal_data.spans_text(F.col("base_spans")).alias("base"),
                                             personal_data.masked(F.col("text"), F.col("all_spans")).alias("text")).collect()}
    assert out[0].base == "email:6:14,phone:24:41,ip:44:52" and out[0].text == "write [email], or call [phone] é [ip]"
    assert out[1].base == "card:5:24" and out[2].text is None and out[3].base == "" and out[4].base == ""
    assert out[10].text == "the password=[secret] is"


def test_archive_round_trip(spark):
    same = "é" * 600
    rows = [(1, "http://a.b.c/x", same), (2, "http://a.b.c/x", same), (2, "http://a.b.c/x", same), (3, None, None), (-4, "x\r\ny", "a\r\n\r\nb")]
    rows += [(100 + i, "http://hot.example/", "p%d" % (i % 9) * 400) for i in range(700)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    holders = defaultdict(list)
    for i, _, html in rows:
        holders[html].append(i)
    want = Counter()
    for i, _, html in rows:
        body, last = (html or "").encode(), max(holders[html])
        again = len(body) >= 1000 and i != last
        want[i, len(body), hashlib.sha1(body).hexdigest(), "revisit" if again else "response", last if again else None] += 1
    keys = pages.select(archive.capture_key(F.col("url"), F.col("page_id")).alias("key"))
    assert Counter(map(tuple, archive.find_captures(archive.write_archive(pages), keys).collect())) == want


def test_small_hosts_are_not_condemned_by_few_pages(spark):
    seen = [(f"http://bad.example.net/{i}", True) for i in range(40)] + [("http://small.other.net/", True)]
    seen += [(f"http://ok{i}.fine.net/", False) for i in range(300)]
    scores = reputation.host_reputation(spark.createDataFrame(seen, "url string, bad boolean"))
    urls = ["http://bad.example.net/x", "http://small.other.net/x", None, "http://A.Example.ORG/es/1?x", "http://new.example/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = {r.page_id: r for r in reputation.judge_urls(pages, scores).collect()}
    assert [out[i].verdict for i in range(5)] == ["block", "allow", "allow", "block", "allow"]
    assert out[3].rule == "example.org/es/" and (out[2].host, out[2].path) == ("", "")
