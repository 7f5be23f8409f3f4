"""Field extraction from one stored HTML page, with Python's ``html.parser``.

The parser is lenient: it keeps a stack of open elements, closes an open
``li`` when the next ``li`` starts, closes elements left open when an
ancestor's end tag arrives, ignores stray end tags and finishes whatever is
still open at the end of a truncated page. It never raises on bad markup.

The extractor in ``pages`` sends this module to the executors; it needs only
the standard library and pyarrow.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)

# Characters trimmed from both ends of labels and values: space, tab, CR, LF.
EDGE_WHITESPACE = " \t\r\n"

MAIN_LIST_CLASS = "lista-tabelara"
BUILDING_LIST_CLASS = "lista-tabelara mobile-list"

ITEM_PARTS = ["item_lists", "item_labels", "item_values"]
#: The array columns that ``parse_batches`` makes of each page.
ARRAYS = ["offer_ids", "titles", "price_attrs", "price_texts", "vat_notes", "map_urls", "links", *ITEM_PARTS]
# As Python objects, pages and their fields take several times the memory of the Arrow batch that they come from,
# and Spark puts up to 10,000 rows into one. So only this many are held at a time.
PAGES_AT_ONCE = 100


def _classes(attrs: dict) -> list[str]:
    return (attrs.get("class") or "").split()


class _Element:
    __slots__ = ("tag", "attrs", "captures")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.captures = []


class PageFieldParser(HTMLParser):
    """Collects the listing fields of one page in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Element] = []
        self.open_texts: list[list] = []
        self.fields = {
            "offer_ids": [], "titles": [], "price_attrs": [], "price_texts": [],
            "vat_notes": [], "items": [], "map_urls": [], "links": [],
        }

    # -- helpers -----------------------------------------------------------
    def _has_ancestor(self, pred) -> bool:
        return any(pred(e) for e in self.stack)

    def _start_capture(self, element: _Element, field: str, extra=None):
        # The field's place is taken now, so that nested elements stay in document order.
        found = self.fields["items" if field == "item" else field]
        buf = [field, [], extra, found, len(found)]
        found.append(None)
        element.captures.append(buf)
        self.open_texts.append(buf)

    def _close(self, element: _Element):
        for buf in element.captures:
            self._finish(buf)
        self.open_texts = [buf for buf in self.open_texts if not any(buf is own for own in element.captures)]

    def _finish(self, buf):
        field, parts, extra, found, place = buf
        text = "".join(parts)
        if field == "item":
            label, sep, value = text.partition(":")
            found[place] = (extra, label.strip(EDGE_WHITESPACE), value.strip(EDGE_WHITESPACE) if sep else None)
        else:
            found[place] = text

    def _pop_to(self, index: int):
        while len(self.stack) > index:
            self._close(self.stack.pop())

    # -- parser callbacks --------------------------------------------------
    def handle_starttag(self, tag, attrs_list):
        attrs = {k: (v if v is not None else "") for k, v in attrs_list}
        if tag == "li":
            for i in range(len(self.stack) - 1, -1, -1):
                t = self.stack[i].tag
                if t == "li":
                    self._pop_to(i)
                    break
                if t in ("ul", "ol"):
                    break
        if attrs.get("itemprop") == "name" and "href" in dict(attrs_list):
            self.fields["links"].append(attrs.get("href"))
        if tag == "iframe" and "data-src" in attrs:
            self.fields["map_urls"].append(attrs["data-src"])
        if attrs.get("class") == "titlu valoare-fara-credit" and "data-pret_euro" in attrs:
            if self._has_ancestor(lambda e: "pret" in _classes(e.attrs)):
                self.fields["price_attrs"].append(attrs["data-pret_euro"])
        if tag in VOID_TAGS:
            return
        element = _Element(tag, attrs)
        classes = _classes(attrs)
        if "identificator-oferta" in classes:
            self._start_capture(element, "offer_ids")
        if "tva" in classes:
            self._start_capture(element, "vat_notes")
        if attrs.get("class") == "pret first blue":
            self._start_capture(element, "price_texts")
        if tag == "h1" and self._has_ancestor(lambda e: "titlu" in _classes(e.attrs)):
            self._start_capture(element, "titles")
        if tag == "li" and self.stack:
            for e in reversed(self.stack):
                if e.tag == "ul":
                    cls = e.attrs.get("class")
                    if cls in (MAIN_LIST_CLASS, BUILDING_LIST_CLASS):
                        self._start_capture(element, "item", "main" if cls == MAIN_LIST_CLASS else "building")
                        break
        self.stack.append(element)

    def handle_startendtag(self, tag, attrs_list):
        self.handle_starttag(tag, attrs_list)
        if tag not in VOID_TAGS and self.stack and self.stack[-1].tag == tag:
            self._close(self.stack.pop())

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                self._pop_to(i)
                return

    def handle_data(self, data):
        for buf in self.open_texts:
            buf[1].append(data)

    def parse_marked_section(self, i, report=1):
        """Read ``<![...]>`` as a comment, as browsers do; the base class raises on unknown sections."""
        return self.parse_bogus_comment(i)

    def finish(self) -> dict:
        self._pop_to(0)
        return self.fields


def parse_page(html: str | None) -> dict:
    """All listing fields of one page; empty lists for a null or unreadable page."""
    parser = PageFieldParser()
    if html:
        try:
            parser.feed(html)
            parser.close()
        except (AssertionError, ValueError):
            pass  # what was read before the fault is kept, and nothing is read twice
    return parser.finish()


def parse_batches(batches, keep: list[str]):
    """Parse the column ``html`` of Arrow batches, a few pages at a time, and hand the ``keep`` columns on."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            part = batch.slice(start, PAGES_AT_ONCE)
            parsed = [parse_page(html) for html in part.column("html").to_pylist()]
            for fields in parsed:
                fields |= {name: [item[i] for item in fields["items"]] for i, name in enumerate(ITEM_PARTS)}
            ids = [fields["offer_ids"][0].strip(EDGE_WHITESPACE) if fields["offer_ids"] else None for fields in parsed]
            arrays = [pa.array([fields[name] for fields in parsed], pa.list_(pa.string())) for name in ARRAYS]
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in keep], pa.array(ids, pa.string()), *arrays],
                                             names=[*keep, "offer_id", *ARRAYS])
