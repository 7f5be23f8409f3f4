"""Page extraction: rendered pages round-trip, malformed pages, page jobs versus plain Python.

The pages built here are made up for the tests, in the listing site's markup.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from casaflow.plans import crawl
from casaflow.sources import html_fields
from casaflow.sources import pages as P
from casaflow.sources.html_fields import parse_page
from tests.conftest import table_dir

DETAIL = (
    '<html><body><span class="identificator-oferta">{id}</span>'
    '<div class="titlu"><h1>{title}</h1></div>'
    '<div class="pret"><div class="titlu valoare-fara-credit" data-pret_euro="{price}"></div></div>'
    '{vat}<ul class="lista-tabelara">{main}</ul><ul class="lista-tabelara mobile-list">{building}</ul>'
    '<iframe data-src="https://maps.example/embed/id/{id}/lat/{lat}/lon/{lon}"></iframe></body></html>'
)


def detail_page(id_, title="Flat", price="80000", vat='<span class="tva">+ TVA</span>', main=None, building=None,
                lat="46.77", lon="23.59"):
    main = main if main is not None else "<li>Nr. camere:<span>2</span></li><li>Suprafaţă utilă:<span>64,5 mp</span></li>"
    building = building if building is not None else "<li>Regim înălţime:<span>S+P+4E</span></li>"
    return DETAIL.format(id=id_, title=title, price=price, vat=vat, main=main, building=building, lat=lat, lon=lon)


def extract(spark, htmls):
    df = spark.createDataFrame([(i, h) for i, h in enumerate(htmls)], "page_id long, html string")
    return {r.page_id: r for r in P.extract_fields(df).collect()}


def test_rendered_page_fields(spark):
    r = extract(spark, [detail_page("X00000001", title="Flat: two rooms &amp; more")])[0]
    assert r.offer_id == "X00000001"
    assert r.titles == ["Flat: two rooms & more"]
    assert r.price_attrs == ["80000"] and r.vat_notes == ["+ TVA"]
    assert [(i.list, i.label, i.value) for i in r.items] == [
        ("main", "Nr. camere", "2"), ("main", "Suprafaţă utilă", "64,5 mp"), ("building", "Regim înălţime", "S+P+4E")]
    assert r.map_urls == ["https://maps.example/embed/id/X00000001/lat/46.77/lon/23.59"]


def test_large_batches_are_parsed_a_few_pages_at_a_time(monkeypatch):
    parsed = []
    monkeypatch.setattr(html_fields, "parse_page", lambda html: parsed.append(html) or parse_page(html))
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(1_001)), "html": [detail_page(f"X{i}") for i in range(1_001)]})
    ids, most = [], 0
    for part in html_fields.parse_batches([batch], keep=["page_id"]):
        ids += zip(part.column("page_id").to_pylist(), part.column("offer_id").to_pylist())
        most = max(most, len(parsed))
        parsed.clear()
    assert most <= 100
    assert ids == [(i, f"X{i}") for i in range(1_001)]


def test_malformed_pages_never_fail(spark):
    # Deliberately broken markup, made up for the test.
    htmls = [
        detail_page("X1", main="<li>Etaj:<span>Etaj 3 / 10</span><li>Nr. camere:<span>3</span>"),  # unclosed li
        detail_page("X2", vat='<span class="tva">TVA inclus</span><span class="tva">fara TVA</span>'),
        '<html><body><div class="titlu"><h1>Truncated pa',
        None,
        "<<<>>> not html at all </div></div>",
        detail_page("X3", main="<li>No colon here</li>"),
    ]
    rows = extract(spark, htmls)
    assert [(i.label, i.value) for i in rows[0].items][:2] == [("Etaj", "Etaj 3 / 10"), ("Nr. camere", "3")]
    assert rows[1].vat_notes == ["TVA inclus", "fara TVA"]
    assert rows[2].titles == ["Truncated pa"] and rows[2].offer_id is None
    assert rows[3].items == [] and rows[3].offer_ids == []
    assert rows[4].offer_ids == []
    assert [(i.label, i.value) for i in rows[5].items][0] == ("No colon here", None)


def test_links_skip_nodes_without_href(spark):
    html = ('<a itemprop="name" href="https://x/a-X1">a</a><a itemprop="name">no link</a>'
            '<a itemprop="name" href="https://x/a-X1">again</a><a itemprop="names" href="https://x/b">b</a>')
    assert extract(spark, [html])[0].links == ["https://x/a-X1", "https://x/a-X1"]


@pytest.fixture(scope="module")
def crawl_dir(spark):
    """A tiny made-up crawl: one stopped and one restarted run of the same date."""
    root = tempfile.mkdtemp(prefix="casaflow-crawl-")
    prefix = "https://www.listings.example/vanzare-apartamente/cluj-napoca?pagina="
    url = "https://www.listings.example/vanzare-apartamente/cluj-napoca/centru/flat-{}"
    runs = [(1, "apartment", dt.date(2020, 9, 22), prefix, 2, dt.datetime(2020, 9, 22, 2), None, "stopped"),
            (2, "apartment", dt.date(2020, 9, 22), prefix, 2, dt.datetime(2020, 9, 22, 7),
             dt.datetime(2020, 9, 22, 9), "completed")]
    index1 = "".join(f'<a itemprop="name" href="{url.format(i)}">x</a>' for i in ("X1", "X2", "X2"))
    pages = [
        (10, 1, prefix + "1", "index", dt.datetime(2020, 9, 22, 2, 1), 200, index1),
        (11, 1, url.format("X1"), "detail", dt.datetime(2020, 9, 22, 2, 2), 200,
         detail_page("X1", price="100000", main="<li>Etaj:<span>Etaj 10 / 12</span></li>"
                     "<li>Nr. camere:<span>3</span></li>")),
        (12, 2, url.format("X1"), "detail", dt.datetime(2020, 9, 22, 7, 2), 200,
         detail_page("X1", price="90000", main="<li>Etaj:<span>Parter / 4</span></li>"
                     "<li>Nr. camere:<span>3</span></li>")),
        (13, 2, url.format("X2"), "detail", dt.datetime(2020, 9, 22, 7, 3), 200,
         detail_page("X2", vat="", price="50000", lat="-46.5", lon="+23.25")),
        (14, 2, url.format("X3"), "detail", dt.datetime(2020, 9, 22, 7, 4), 200, detail_page("X3")),
        (15, 2, prefix + "2", "index", dt.datetime(2020, 9, 22, 7, 5), 503, None),
    ]
    spark.createDataFrame(runs, "run_id long, property_kind string, run_date date, url_prefix string, max_pages int, "
                                "started_at timestamp_ntz, ended_at timestamp_ntz, status string") \
        .write.parquet(f"{root}/crawl_runs.parquet")
    spark.createDataFrame(pages, "page_id long, run_id long, url string, page_kind string, fetched_at timestamp_ntz, "
                                 "http_status int, html string").write.parquet(f"{root}/listing_pages.parquet")
    spark.read.parquet(f"{table_dir('sf0.01')}/attribute_labels.parquet").write.parquet(
        f"{root}/attribute_labels.parquet")
    return root


def test_snapshot_from_rendered_pages(spark, crawl_dir):
    rows = {r.id: r for r in crawl.build_apartment_snapshot(spark, crawl_dir).collect()}
    assert set(rows) == {"X1", "X2"}  # X3 is not linked from any index page
    x1, x2 = rows["X1"], rows["X2"]
    assert x1.price == 90000.0 and x1.floor is None and x1.rooms == 3  # latest fetch wins over the stopped run
    assert x1.vat == "TVA" and abs(x1.total_price - 107100.0) < 1e-6
    assert x1.usable_area is None and x2.usable_area == 64.0 and x1.height_code == "S+P+4E"
    assert x2.vat == "Fara TVA" and x2.total_price == 50000.0
    assert (x2.latitude, x2.longitude) == (-46.5, 23.25)
    coverage = crawl.index_page_coverage(spark, crawl_dir).collect()
    assert [(r.page_no, r.url.endswith("=2")) for r in coverage] == [(2, True)]


def test_snapshot_write_replaces_only_its_date(spark, crawl_dir):
    from casaflow.sources.tables import write_partitions

    out = tempfile.mkdtemp(prefix="casaflow-snap-")
    first = crawl.build_apartment_snapshot(spark, crawl_dir)
    older = first.limit(1).withColumn("snapshot_date", F.lit(dt.date(2020, 9, 15)))
    write_partitions(older, out)
    crawl.build_apartment_snapshot(spark, crawl_dir, output_path=out)
    crawl.build_apartment_snapshot(spark, crawl_dir, output_path=out)
    stored = spark.read.parquet(out)
    assert stored.where(F.col("snapshot_date") == dt.date(2020, 9, 22)).count() == first.count()
    assert stored.where(F.col("snapshot_date") == dt.date(2020, 9, 15)).count() == 1
    assert [f for f in sorted(os.listdir(out)) if not f.startswith(("_", "."))] == [
        "snapshot_date=2020-09-15", "snapshot_date=2020-09-22"]


# --- page jobs versus plain Python over the stored pages ------------------------

@pytest.fixture(scope="module")
def parsed_pages():
    con = duckdb.connect()
    d = table_dir("sf0.01")
    rows = con.execute(f"""SELECT p.page_id, p.run_id, p.url, p.page_kind, p.http_status, p.html, p.fetched_at,
                                  r.run_date, r.property_kind
                           FROM '{d}/listing_pages.parquet' p JOIN '{d}/crawl_runs.parquet' r USING (run_id)""").fetchall()
    labels = {(l, k): c for l, k, c in con.execute(f"SELECT label, property_kind, column_name FROM "
                                                     f"'{d}/attribute_labels.parquet'").fetchall()}
    out = []
    for pid, rid, url, kind, status, html, fetched, run_date, pkind in rows:
        good = status == 200 and html is not None
        out.append(dict(page_id=pid, run_id=rid, url=url, kind=kind, good=good, fetched=fetched, run_date=run_date,
                        pkind=pkind, f=parse_page(html) if good else None))
    return out, labels


def test_vat_flags_match_python(spark, base_dir, parsed_pages):
    pages, _ = parsed_pages
    want = {(p["page_id"], len(p["f"]["vat_notes"]), "TVA" if any("TVA" in n for n in p["f"]["vat_notes"])
             else "Fara TVA") for p in pages if p["good"] and p["kind"] == "detail"}
    got = {tuple(r) for r in crawl.vat_flags(spark, base_dir).collect()}
    assert got == want


def test_geo_frames_match_python(spark, base_dir, parsed_pages):
    pages, _ = parsed_pages
    want = set()
    for p in pages:
        if p["good"] and p["kind"] == "detail" and p["f"]["map_urls"]:
            s = "".join(p["f"]["map_urls"])

            def after(marker):
                i = s.find(marker)
                return None if i < 0 else s[i + len(marker):]

            fid = after("/id/")
            fid = fid.split("/")[0] if fid is not None else None
            fid = fid if fid and re.fullmatch(r"[A-Z0-9]+", fid) else None
            nums = []
            for m in ("/lat/", "/lon/"):
                rest = after(m)
                mm = re.match(r"[+-]?[0-9]+\.[0-9]+", rest) if rest is not None else None
                nums.append(float(mm.group(0)) if mm else None)
            want.add((p["page_id"], len(p["f"]["map_urls"]), fid, nums[0], nums[1]))
    got = {tuple(r) for r in crawl.parse_geo_frames(spark, base_dir).collect()}
    assert got == want


def test_house_prices_match_python(spark, base_dir, parsed_pages):
    pages, _ = parsed_pages
    want = set()
    for p in pages:
        if p["good"] and p["kind"] == "detail" and p["pkind"] == "house":
            text = p["f"]["price_texts"][0] if p["f"]["price_texts"] else None
            m = re.search(r"USD([0-9]+\.[0-9]+)", text) if text else None
            price = None
            if m:
                price = float(m.group(1)) * 1000
                price = round(price * 1000 if price < 10000 else price, 2)
            want.add((p["page_id"], text, price))
    got = {tuple(r) for r in crawl.parse_house_prices(spark, base_dir).collect()}
    assert got == want


def test_quarantine_matches_python(spark, base_dir, parsed_pages):
    pages, _ = parsed_pages
    want = set()
    num = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    for p in pages:
        if p["kind"] != "detail":
            continue
        if not p["good"]:
            reason = "failed_fetch"
        else:
            f = p["f"]
            has_id = any(x.strip(" \t\r\n") for x in f["offer_ids"])
            if p["pkind"] == "house":
                has_price = any(re.search("USD[0-9]", t) for t in f["price_texts"])
            else:
                has_price = any(num.match(a.strip(" \t\r\n")) for a in f["price_attrs"])
            reason = ("no_offer_id" if not has_id else "no_price" if not has_price
                      else "no_attributes" if not f["items"] else None)
        if reason:
            want.add((p["page_id"], p["run_id"], p["url"], reason))
    got = {tuple(r) for r in crawl.quarantine_bad_pages(spark, base_dir).collect()}
    assert got == want


def _pairs_python(pages, labels, latest_only=False):
    chosen = [p for p in pages if p["good"]]
    if latest_only:
        best = {}
        for p in chosen:
            k = (p["url"], p["run_date"])
            if k not in best or (p["fetched"], p["page_id"]) > (best[k]["fetched"], best[k]["page_id"]):
                best[k] = p
        chosen = list(best.values())
    out = []
    for p in chosen:
        if p["kind"] != "detail":
            continue
        f = p["f"]
        offer = f["offer_ids"][0].strip(" \t\r\n") if f["offer_ids"] else None
        pos = Counter()
        for lst, label, value in f["items"]:
            pos[lst] += 1
            out.append(dict(page_id=p["page_id"], offer_id=offer, list=lst, position=pos[lst], label=label,
                            value=value, column=labels.get((label, p["pkind"])), run_date=p["run_date"],
                            pkind=p["pkind"]))
    return out


def test_attribute_pairs_match_python(spark, base_dir, parsed_pages):
    pages, labels = parsed_pages
    want = Counter((r["page_id"], r["offer_id"], r["list"], r["position"], r["label"], r["value"], r["column"])
                   for r in _pairs_python(pages, labels))
    got = Counter(tuple(r) for r in crawl.extract_attribute_pairs(spark, base_dir).collect())
    assert got == want


def test_attribute_conflicts_match_python(spark, base_dir, parsed_pages):
    pages, labels = parsed_pages
    groups = defaultdict(set)
    for r in _pairs_python(pages, labels, latest_only=True):
        if r["offer_id"] is not None and r["column"] is not None and r["value"] is not None:
            groups[(r["run_date"], r["offer_id"], r["column"])].add(r["value"].strip(" \t\r\n"))
    want = {(k[0], k[1], k[2], len(v), tuple(sorted(v))) for k, v in groups.items() if len(v) >= 2}
    got = {(r.run_date, r.offer_id, r.column_name, r.n_values, tuple(r.values))
           for r in crawl.attribute_conflicts(spark, base_dir).collect()}
    assert got == want


def test_unmapped_labels_match_python(spark, base_dir, parsed_pages):
    pages, labels = parsed_pages
    acc = defaultdict(lambda: [0, set(), None])
    for r in _pairs_python(pages, labels):
        if r["column"] is None and r["label"].strip(" \t\r\n") != "":
            a = acc[(r["pkind"], r["label"])]
            a[0] += 1
            a[1].add(r["page_id"])
            a[2] = r["run_date"] if a[2] is None else min(a[2], r["run_date"])
    want = {(k[0], k[1], v[0], len(v[1]), v[2]) for k, v in acc.items()}
    got = {tuple(r) for r in crawl.unmapped_attribute_labels(spark, base_dir).collect()}
    assert got == want


def test_pivot_matches_python(spark, base_dir, parsed_pages):
    pages, labels = parsed_pages
    vals = defaultdict(lambda: defaultdict(set))
    for r in _pairs_python(pages, labels, latest_only=True):
        if r["pkind"] == "apartment" and r["offer_id"] is not None and r["column"] is not None:
            v = r["value"].strip(" \t\r\n") if r["value"] is not None else None
            if v is not None:
                vals[(r["run_date"], r["offer_id"])][r["column"]].add(v)
            else:
                vals[(r["run_date"], r["offer_id"])]
    want = {}
    for k, cols in vals.items():
        want[k] = ({c: min(v) for c, v in cols.items()}, sum(1 for v in cols.values() if len(v) >= 2))
    got = {}
    for r in crawl.pivot_listing_attributes(spark, base_dir).collect():
        d = r.asDict()
        cols = {c: d[c] for c in crawl.APARTMENT_ATTRIBUTES if d[c] is not None}
        got[(r.run_date, r.offer_id)] = (cols, r.n_conflicts)
    assert got == want


def test_floor_text_matches_python(spark, base_dir, parsed_pages):
    pages, labels = parsed_pages
    counts = Counter(r["value"].strip(" \t\r\n") for r in _pairs_python(pages, labels)
                     if r["column"] == "floor" and r["value"] is not None)

    def first(pattern, s):
        m = re.search(pattern, s) if s is not None else None
        return int(m.group(0)) if m else None

    want = set()
    for v, n in counts.items():
        before, sep, after = v.partition("/")
        want.add((v, first("[0-9]", v), first("[0-9]+", before), first("[0-9]+", after) if sep else None, n))
    got = {tuple(r) for r in crawl.floor_from_text(spark, base_dir).collect()}
    assert got == want


def _snapshot_python(pages, labels, kind):
    """The snapshot rule restated in plain Python over parsed pages."""
    good = [p for p in pages if p["good"] and p["pkind"] == kind]
    best = {}
    for p in good:
        k = (p["url"], p["run_date"])
        if k not in best or (p["fetched"], p["page_id"]) > (best[k]["fetched"], best[k]["page_id"]):
            best[k] = p
    latest = list(best.values())
    linked = {(p["run_date"], u) for p in latest if p["kind"] == "index" for u in p["f"]["links"]}
    spec = crawl.APARTMENT_SPEC if kind == "apartment" else crawl.HOUSE_SPEC
    ws = " \t\r\n"

    def first(pattern, s):
        m = re.search(pattern, s) if s is not None else None
        return m.group(0) if m else None

    def convert(v, how):
        if v is None:
            return None
        if how == "text":
            t = v.strip(ws)
            return t or None
        if how == "floor":
            n = first("[0-9]+", v.partition("/")[0])
            return int(n) if n else None
        n = first("[0-9]+", v)
        return None if n is None else (int(n) if how == "int" else float(n))

    rows = defaultdict(list)
    for p in latest:
        if p["kind"] != "detail" or (p["run_date"], p["url"]) not in linked:
            continue
        f = p["f"]
        oid = f["offer_ids"][0].strip(ws) if f["offer_ids"] else None
        if not oid:
            continue
        vals = {c: [] for c in spec}
        for _, label, value in f["items"]:
            col = labels.get((label, kind))
            if col in spec:
                c = convert(value, spec[col])
                if c is not None:
                    vals[col].append(c)
        rec = {c: (min(v) if v else None) for c, v in vals.items()}
        title = f["titles"][0].strip(ws) if f["titles"] else None
        rec["title"] = title or None
        if kind == "apartment":
            prices = []
            for a in f["price_attrs"]:
                t = a.strip(ws)
                if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
                    prices.append(float(t))
            price = min(prices) if prices else None
        else:
            text = f["price_texts"][0] if f["price_texts"] else None
            m = re.search(r"USD([0-9]+\.[0-9]+)", text) if text else None
            price = None
            if m:
                price = float(m.group(1)) * 1000
                price = round(price * 1000 if price < 10000 else price, 2)
        vat = "TVA" if any("TVA" in n for n in f["vat_notes"]) else "Fara TVA"
        frames = " ".join(f["map_urls"])
        lat = re.search(r"/lat/([+-]?[0-9]+\.[0-9]+)", frames)
        lon = re.search(r"/lon/([+-]?[0-9]+\.[0-9]+)", frames)
        rec.update(price=price, vat=vat, website=p["url"],
                   total_price=None if price is None else (price * 1.19 if vat == "TVA" else price),
                   latitude=float(lat.group(1)) if lat else None, longitude=float(lon.group(1)) if lon else None)
        rows[(oid, p["run_date"])].append(rec)
    out = {}
    for key, recs in rows.items():
        merged = {}
        for c in recs[0]:
            present = [r[c] for r in recs if r[c] is not None]
            merged[c] = min(present) if present else None
        out[key] = merged
    return out


@pytest.mark.parametrize("kind", ["apartment", "house"])
def test_snapshot_build_matches_python(spark, base_dir, parsed_pages, kind):
    pages, labels = parsed_pages
    want = _snapshot_python(pages, labels, kind)
    job = crawl.build_apartment_snapshot if kind == "apartment" else crawl.build_house_snapshot
    got = {(r.id, r.snapshot_date): r.asDict() for r in job(spark, base_dir).collect()}
    assert set(got) == set(want)
    for key, rec in want.items():
        for c, v in rec.items():
            g = got[key][c]
            assert (g is None and v is None) or (isinstance(v, float) and abs(g - v) < 1e-6) or g == v, (key, c, g, v)


def test_snapshot_conflicts_are_attribute_conflicts(spark, base_dir):
    snap = {(r.snapshot_date, r.id, r.column_name, tuple(r["values"]))
            for r in crawl.apartment_snapshot_conflicts(spark, base_dir).collect()}
    attrs = {(r.run_date, r.offer_id, r.column_name, tuple(r["values"]))
             for r in crawl.attribute_conflicts(spark, base_dir).collect()}
    assert snap and snap <= attrs
