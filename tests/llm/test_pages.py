"""Main text of pages, and archives read back by range."""

from __future__ import annotations

import base64
import hashlib
import io
import zipfile

import pytest

from tidemark.llm import html_text, warc

PAGE = ("<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
        "<nav><ul><li><a href=/>Home</a></li></ul></nav><div class=\"ad top\">Buy</div>{body}"
        "<div id=comments><p>First!</p></div><footer>&copy; us</footer></body></html>")


def plain_lcs(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_common_lines():
    import random
    rng = random.Random(3)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 12))] for _ in range(2))
        found = html_text.common_lines(a, b)
        assert len(found) == plain_lcs(a, b)
        rest = iter(b)
        assert all(a[k] in rest for k in sorted(found))


def test_main_text(spark):
    article = "<article><header><h1>Fish &amp;\n chips</h1></header><p><b>One.<br><p>Two &lt;x&gt;\xa0y</p></article>"
    plain = "<div>Welcome to our site</div><p>{}</p><p>Call us any time</p>"
    rows = [(1, "http://a.org/x/1", PAGE.format(body=article), None), (2, "http://a.org/x/2?p=1", PAGE.format(body=article), None),
            (3, "http://b.org/1", PAGE.format(body=plain.format("About cats")), None),
            (4, "http://b.org/2", PAGE.format(body=plain.format("About dogs")), "x"),
            (5, "http://c.org/", PAGE.format(body=plain.format("Alone")), "x"),
            (6, None, None, None), (7, "", "", None), (8, "http://d.org/", "<article><p>Cut &am", None)]
    found = html_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string").coalesce(1))
    got = {r["page_id"]: r["text"] for r in found.coalesce(1).collect()}
    assert got[1] == got[2] == "Fish & chips\n\nOne.\n\nTwo <x> y"
    assert got[5] == "Welcome to our site\n\nAlone\n\nCall us any time"
    assert got[6] == got[7] == "" and got[8].startswith("Cut")
    assert got[3] == "About cats" and got[4] == "About dogs"
    assert html_text.extract(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_long_pages_of_equal_lines():
    same = ["x"] * 20_000
    assert len(html_text.common_lines(same, same[:15_000] + ["y"])) == 15_000


def extracted(spark, bodies: list[str]) -> list[str]:
    rows = [(k, f"http://a.org/{k:05}", f"<body>{body}</body>") for k, body in enumerate(bodies)]
    found = html_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string").coalesce(1))
    return [r["text"] for r in found.orderBy("page_id").collect()]


def test_repeated_lines_of_a_host_go_inside_main_elements(spark):
    body = "<main><p>Open all day<p>{0} is a topic of its own<p>{1}</main>"
    found = extracted(spark, [body.format(f"Topic {k}", "Quoted twice" if k in (4, 5) else f"End {k}") for k in range(12)])
    assert found[4] == "Topic 4 is a topic of its own\n\nQuoted twice"
    assert found[9] == "Topic 9 is a topic of its own\n\nEnd 9"
    # Two pages say too little about what the host repeats inside main elements.
    assert extracted(spark, [body.format(k, k) for k in range(2)])[0].startswith("Open all day")


def test_copies_keep_their_text(spark):
    article = "<article><p>A long story about the sea<p>and its many fish<p>{}</article>"
    menu = "<p>All stories<p>Write to us</p>"
    copies = [menu + article.format("The end")] * 450 + [menu + article.format(f"Ending {k}") for k in range(20)]
    found = extracted(spark, copies)
    assert set(found[:450]) == {"A long story about the sea\n\nand its many fish\n\nThe end"}
    assert found[460] == "A long story about the sea\n\nand its many fish\n\nEnding 10"


def test_teasers_do_not_replace_the_article(spark):
    story = "<p>Welcome</p><article><p>Read more {0}</article><p>Story {0} goes on and on for many more words than that</p>"
    assert extracted(spark, [story.format(k) for k in range(3)])[1] == (
        "Read more 1\n\nStory 1 goes on and on for many more words than that")
    quoted = "<article><p class='related work'>Earlier studies<p class='ad'>Buy<p>New results</article>"
    assert extracted(spark, [quoted]) == ["Earlier studies\n\nNew results"]


def test_archives_round_trip(spark, tmp_path):
    html = {1: "<p>é</p>", 2: "<p>é</p>", 9: "<p>é</p>", 3: None, 4: "", 5: "x" * 300_000, 6: "a\r\n\r\nb"}
    rows = [(k, None if k == 6 else f"http://h/{k}", v, "x") for k, v in html.items()]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string")
    got = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(pages, str(tmp_path))).collect()}
    assert got.keys() == html.keys()
    for k, text in html.items():
        data = (text or "").encode()
        twins = [j for j, other in html.items() if (other or "") == (text or "")]
        r = got[k]
        assert r["payload_bytes"] == len(data)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (("response", None) if k == max(twins) else ("revisit", max(twins)))
        assert r["payload"] == (data if k == max(twins) else None)
    assert warc.write_archives(pages.limit(0), str(tmp_path)).count() == 0


def test_archived_pages_without_a_number(spark, tmp_path):
    rows = [(None, None, "same"), (7, None, "same"), (None, None, "alone"), (8, None, "twice"), (8, None, "twice")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    read = warc.read_archives(warc.write_archives(pages, str(tmp_path))).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"] or 0, r["payload"] or b"") for r in read) == [
        (0, "response", 0, b"alone"), (0, "revisit", 7, b""), (7, "response", 0, b"same"),
        (8, "response", 0, b"twice"), (8, "response", 0, b"twice")]


@pytest.mark.parametrize("wide", [False, True])
def test_zip_directories(wide):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for name, data in (("a", b"12345"), ("dir/b", b"")):
            with package.open(zipfile.ZipInfo(name), "w", force_zip64=wide) as member:
                member.write(data)
        package.writestr("packed", b"0" * 99, zipfile.ZIP_DEFLATED)
        if wide:
            for k in range(66_000):  # more members than the plain directory can count
                package.writestr(str(k), b"")
    found = warc.stored_members(out)
    offset, size = found["a"]
    assert out.getvalue()[offset:offset + size] == b"12345" and found["dir/b"][1] == 0 and "packed" not in found
