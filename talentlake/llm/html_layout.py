"""Visible text of HTML pages, laid out roughly as a browser shows it.

Start and end tags build a tree with the implied tags that HTML leaves out, kept as a stack of open
elements. Each list item and table cell has a text flow of its own, which is set into its parent's when
it closes: items behind their marker, cells padded so that columns line up. Blocks stand on lines of their own, with
blank lines where margins are. Scripts, styles and hidden elements give no text; formulas, the labels
of drawings and what form fields hold do. Rules of the page's own style sheets hide elements from where they stand on, if
they name them by tag, class or id alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame

_NOTE = r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
_ANY, _NOTES = re.compile(r"<(?=[!?]|/?[a-zA-Z])"), re.compile(r"<(?=[!?])")
#: Where a tag or comment may start, and its form: with quoted values, without regard to quotes, and comments alone.
_FORMS = [
    (_ANY, re.compile(_NOTE + r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S)),
    (_ANY, re.compile(_NOTE + r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>", re.S)),
    (_NOTES, re.compile(_NOTE, re.S))]
#: Only tags that match can have an attribute that matters here.
_TELLING = re.compile(r"hidden|style|start|open|value|span", re.I)
_ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|[^\s>]++))?""")
_DECLARATION = re.compile(r"""(?:[^;"'(]|"[^"]*+"?|'[^']*+'?|\([^)]*+\)?)++""")
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_AT_RULE = re.compile(r"@[^{};]*+(?:;|\{(?:[^{}]++|\{[^{}]*+\}?)*+\}?)?")
_SELECTOR = re.compile(r"([a-z][a-z0-9]*)?((?:[.#][\w-]+)*)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")

RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style template noscript title iframe noembed noframes datalist object audio video canvas".split())
#: Parts of drawings and formulas that are not shown where they stand.
UNDRAWN = frozenset("annotation annotation-xml clippath defs desc marker mask metadata mphantom pattern symbol".split())
#: Elements within drawings and formulas that hold page content again, and those that end a drawing or formula anywhere else.
INSETS = frozenset("foreignobject desc mi mo mn ms mtext annotation-xml".split())
ENDING = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small "
    "span strong strike sub sup table tt u ul var".split())
#: Kinds of form fields that don't show their value as text.
UNLABELLED = frozenset("hidden checkbox radio file image password range color".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot th thead tr ul".split())
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
_PARTS = {"tr", "td", "th", "thead", "tbody", "tfoot", "caption", "colgroup"}
#: What a start tag closes, and the elements beyond which it doesn't look.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}), **dict.fromkeys(("thead", "tbody", "tfoot"), (_PARTS, {"table"})), "body": ({"head"}, {"html"}),
}


def _attributes(written: str) -> dict[str, str]:
    """Attributes by name; of one that is repeated, the first counts."""
    found: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(written):
        found.setdefault(name.lower(), unescape(value.strip(value[0]) if value[:1] in ("'", '"') else value))
    return found


def _style(written: str) -> dict[str, str]:
    """Values by property; the last one counts, or the last important one."""
    found: dict[str, tuple[bool, str]] = {}
    for declaration in _DECLARATION.findall(_COMMENT.sub("", written)):
        name, _, value = declaration.partition(":")
        value, mark, _ = value.lower().partition("!")
        name = name.strip().lower()
        if mark or not found.get(name, (False,))[0]:
            found[name] = bool(mark), value.strip()
    return {name: value for name, (_, value) in found.items()}


class _Sheet:
    """Rules of style sheets that may hide elements: those whose selector is a tag, classes, an id or several of these for one element."""

    def __init__(self) -> None:
        self.rules: dict[str, list[tuple[tuple[int, int, int], int, frozenset[str], str]]] = {}
        self.size = 0

    def add(self, written: str) -> None:
        for rule in _AT_RULE.sub("", _COMMENT.sub("", written)).split("}"):
            selectors, _, declarations = rule.partition("{")
            if "display" not in declarations.lower() and "visibility" not in declarations.lower():
                continue
            for selector in selectors.split(","):
                named = _SELECTOR.fullmatch(selector.strip())
                if named and named[0]:
                    marks = re.findall(r"[.#][\w-]+", named[2])
                    names = [*marks, *([named[1].lower()] if named[1] else [])]
                    ids = sum(mark[0] == "#" for mark in marks)
                    self.size += 1
                    self.rules.setdefault(names[0], []).append(((ids, len(marks) - ids, len(names) - len(marks)), self.size, frozenset(names), declarations))

    def style(self, tag: str, attributes: dict[str, str]) -> str:
        """Declarations for an element, the weightiest last, its own ``style`` behind them."""
        names = {tag, "#" + attributes.get("id", ""), *("." + name for name in attributes.get("class", "").split())}
        found = sorted(rule for name in names for rule in self.rules.get(name, ()) if rule[2] <= names) if self.rules else []
        return ";".join([*(rule[3] for rule in found), attributes.get("style", "")])


class _Flow:
    """Lines of text as they fill up."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank = False

    def write(self, text: str, as_is: bool) -> None:
        if as_is:
            first, *rest = text.split("\n")
            self.line.append(first)
            for line in rest:
                self.end(True)
                self.line.append(line)
            return
        text = _SPACE.sub(" ", text)
        if not self.line or self.line[-1].endswith(" "):
            text = text[1:] if text.startswith(" ") else text
        if text:
            self.line.append(text)

    def end(self, empty: bool = False) -> None:
        """End the line; without text it only counts if ``empty`` lines do."""
        line = "".join(self.line).rstrip(" ")
        self.line = []
        if line or empty:
            self.put([line])

    def put(self, lines: list[str]) -> None:
        if self.blank and self.lines and lines:
            self.lines.append("")
        self.blank = False
        self.lines += lines

    def closed(self) -> list[str]:
        self.end()
        return self.lines


class _Element:
    """An open element: ``shown`` if it has a place on the page, ``seen`` if its text is visible there, ``drawing`` if it holds parts of a drawing or formula."""

    def __init__(self, tag: str, parent: _Element | None, shown: bool = True, written: str = "", sheet: _Sheet | None = None):
        ruled = sheet is not None and bool(sheet.rules)
        attributes = _attributes(written) if ruled or _TELLING.search(written) else {}
        style = _style(sheet.style(tag, attributes)) if sheet is not None and (ruled or "style" in attributes) else {}
        self.tag = tag
        away = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
        self.shown = shown and style.get("display", "none" if away else "") != "none"
        #: Whether only a summary is shown, which is the first one.
        self.folded = tag == "details" and "open" not in attributes
        self.summed_up = False
        if parent is not None and parent.folded:
            self.shown &= tag == "summary" and not parent.summed_up
            parent.summed_up |= tag == "summary"
        self.visible = parent is None or parent.visible
        if style.get("visibility") in ("visible", "hidden", "collapse", "initial"):
            self.visible = style["visibility"] in ("visible", "initial")
        self.drawn = tag in ("text", "foreignobject") or (tag != "svg" and (parent is None or parent.drawn))
        self.drawing = tag in ("svg", "math") or bool(parent and parent.drawing and tag not in INSETS)
        self.seen = self.shown and self.visible and self.drawn and not self.folded
        self.as_is = tag in ("pre", "textarea") or bool(parent and parent.as_is)
        self.flow = _Flow() if parent is None or tag in ("li", "td", "th") else parent.flow
        self.in_item = tag == "li" or bool(parent and parent.in_item)
        self.rows: list[list[tuple[list[str], int]]] = []
        span = re.match(r"\s*(\d{1,4})", attributes.get("colspan", "")) if tag in ("td", "th") else None
        self.span = min(max(int(span[1]), 1), 1000) if span else 1
        self.label = attributes.get("value", "") if tag == "input" and attributes.get("type", "").strip().lower() not in UNLABELLED else ""
        self.number = 0
        if tag == "ol":
            start = re.match(r"\s*(\d{1,9})", attributes.get("start", ""))
            self.number = int(start[1]) if start else 1


def _table(rows: list[list[tuple[list[str], int]]]) -> list[str]:
    """Cells side by side, each column as wide as its widest line; cells that span columns are as wide as these with their gaps."""
    cells = []
    for row in rows:
        ends = list(accumulate(span for _, span in row))
        cells.append([(lines, end - span, end) for (lines, span), end in zip(row, ends, strict=True)])
    widths = [0] * max((row[-1][2] for row in cells), default=0)
    room = lambda start, end: sum(widths[start:end]) + 2 * (end - start - 1)
    for lines, start, end in sorted((cell for row in cells for cell in row), key=lambda cell: cell[2] - cell[1]):
        widths[end - 1] += max(max(map(len, lines), default=0) - room(start, end), 0)
    return [
        "  ".join(part.ljust(room(start, end)) for part, (_, start, end) in zip(line, row, strict=True)).rstrip()
        for row in cells for line in zip_longest(*[lines for lines, _, _ in row], fillvalue="")]


class _Page:
    def __init__(self) -> None:
        self.open = [_Element("", None)]
        self.counts: Counter[str] = Counter()
        self.sheet = _Sheet()

    def nearest(self, *tags: str) -> _Element | None:
        if not any(self.counts[tag] for tag in tags):
            return None
        return next((e for e in reversed(self.open) if e.tag in tags), None)

    def start(self, tag: str, attributes: str) -> None:
        if tag in ENDING:
            while self.open[-1].drawing:
                self.close({self.nearest("svg", "math").tag})
        drawing = self.open[-1].drawing
        closed, limits = CLOSES.get(tag, ((), ()))
        if tag in BLOCKS and tag not in ("td", "th", "tr", "option"):
            self.close({"p"}, {"table", "td", "th", "li", "button"})
        if closed:
            self.close(closed, limits)
        if tag in ("td", "th") and self.nearest("tr", "table") and self.nearest("tr", "table").tag == "table":
            self.start("tr", "")
        parent = self.open[-1]
        element = _Element(tag, parent, parent.shown and tag not in UNSEEN and not (drawing and tag in UNDRAWN), attributes, self.sheet)
        if element.shown:
            if tag == "br":
                parent.flow.end(True)
            elif tag in BLOCKS and element.flow is parent.flow:
                parent.flow.end()
                parent.flow.blank |= tag in SPACED and not parent.in_item
            if tag == "tr" and (table := self.nearest("table")):
                table.rows.append([])
            if drawing and tag == "text":
                parent.flow.write(" ", False)
            if element.label and element.seen:
                parent.flow.write(f" {element.label} ", False)
        if tag not in VOID:
            self.open.append(element)
            self.counts[tag] += 1
            if attributes.endswith("/") and (drawing or tag in ("svg", "math")):
                self.close({tag})

    def close(self, tags, limits=()) -> None:
        """Close the innermost element of ``tags`` and all within it, unless one of ``limits`` lies between."""
        if not any(self.counts[tag] for tag in tags):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                while len(self.open) > k:
                    self.finish(self.open.pop())
                if len(tags) > 1:
                    self.close(tags, limits)
                return
            if self.open[k].tag in limits:
                return

    def finish(self, element: _Element) -> None:
        self.counts[element.tag] -= 1
        if not element.shown:
            return
        parent, tag = self.open[-1], element.tag
        if tag == "li":
            outer = self.nearest("ul", "ol", "menu", "dir")
            mark = "- "
            if outer is not None and outer.tag == "ol":
                mark = f"{outer.number}. "
                outer.number += 1
            if not element.seen:
                mark = " " * len(mark)
            lines = element.flow.closed()
            parent.flow.end()
            parent.flow.put([(" " * len(mark) if k else mark) + line if line else "" for k, line in enumerate(lines)])
        elif tag in ("td", "th"):
            table = self.nearest("table")
            if table is not None and table.rows:
                table.rows[-1].append((element.flow.closed(), element.span))
            else:
                parent.flow.put(element.flow.closed())
        elif tag == "text" and parent.drawing:
            element.flow.write(" ", False)
        elif tag in BLOCKS:
            element.flow.end()
            if tag == "table":
                element.flow.put(_table([row for row in element.rows if any(lines for lines, _ in row)]))
            element.flow.blank |= tag in SPACED and not element.in_item

    def text(self, text: str) -> None:
        top = self.open[-1]
        if top.seen and text:
            top.flow.write(unescape(text) if "&" in text else text, top.as_is)


class _Tags:
    """Finds the tags and comments of a page in one pass.

    Once a tag has no end outside quotes, quotes count no more on this page; once one has no end at all, the rest is text but for comments.
    """

    def __init__(self, html: str):
        self.html = html
        self.forms = iter(_FORMS)
        self.start, self.form = next(self.forms)

    def after(self, at: int) -> re.Match[str] | None:
        while begin := self.start.search(self.html, at):
            if found := self.form.match(self.html, begin.start()):
                return found
            self.start, self.form = next(self.forms)
        return None


def visible_text(html: str) -> str:
    """The text a reader sees on the page, with its layout in plain characters."""
    page, tags, at = _Page(), _Tags(html), 0
    while True:
        tag = tags.after(at)
        page.text(html[at : tag.start() if tag else len(html)])
        if not tag:
            break
        at = tag.end()
        close, name, attributes = tag.groups() if tag.re.groups else ("", "", "")
        name = (name or "").lower()
        if not name:
            continue
        if close:
            page.close({name}, () if name in ("table", "body", "html") else ("table",) if name not in _PARTS else ())
            continue
        page.start(name, attributes)
        if name in RAW and page.open[-1].tag == name:
            end = re.compile(rf"</{name}[^>]*+>?", re.I).search(html, at)
            content = html[at : end.start() if end else len(html)]
            if name == "style" and _attributes(attributes).get("media", "all").strip().lower() in ("", "all", "screen"):
                page.sheet.add(content)
            page.text(content)
            at = end.end() if end else len(html)
            page.close({name})
    while len(page.open) > 1:
        page.finish(page.open.pop())
    return "\n".join(page.open[0].flow.closed()).strip("\n")


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with column ``html`` replaced by ``text``, the page's visible text; null stays null, and other columns stay."""
    others = [c for c in pages.columns if c not in (html, text)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [None if page is None else visible_text(page) for page in batch[html].to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in others], pa.array(found, pa.string())], [*others, text])

    kinds = [f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in others]
    return pages.select(*others, html).mapInArrow(extract, ", ".join([*kinds, f"`{text}` string"]))
