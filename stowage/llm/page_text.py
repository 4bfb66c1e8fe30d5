"""The visible text of web pages, laid out as a browser would.

A page becomes a tree in which tags that may be left out are added, hidden parts are
marked, and the rest is written out: blocks on lines of their own, paragraphs apart,
list items with their markers, and table cells in aligned columns. Parts can be hidden
by their tag, by attributes, and by rules of the page's style sheets for tags, classes
and ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.session import read_table

TAG = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>(?:[^\"'>]|\"[^\"]*\"|'[^']*')*)>|[^>]*(?:>|\Z))", re.S
)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")
SHOWING = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([\w-]+)\s*(!\s*important)?", re.I)
HIDING = frozenset((("display", "none"), ("visibility", "hidden"), ("visibility", "collapse")))
SIMPLE_SELECTOR = re.compile(r"(?:\*|[a-zA-Z][\w-]*)?(?:[.#][\w-]+)*")
SELECTOR_PART = re.compile(r"[.#]?[\w-]+")
SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("script style title textarea xmp iframe noembed noframes".split())
NEVER_SHOWN = frozenset(
    "head script style title template noscript iframe noembed noframes object audio video canvas svg math datalist".split()
)
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset hr menu".split())
DRAWN = frozenset(("svg", "math"))
BLOCK = APART | frozenset(
    "html body div article section nav header footer main aside address form li dt dd tr td th thead tbody tfoot "
    "caption center details summary dialog figcaption legend search hgroup option optgroup".split()
)
IN_HEAD = frozenset("head base link meta title style script noscript template".split())
CLOSES_PARAGRAPH = BLOCK - frozenset("html body td th tr thead tbody tfoot caption option optgroup".split())

# A start tag ends the open elements in the first set, unless one of the second set is in between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "body": ({"head"}, set()),
}
DEEPEST = 200
MOST_COLUMNS, MOST_ROWS = 1000, 65534  # that one cell can span
BATCH_CHARACTERS = 64_000_000


class Element:
    """A tag with its visible children: elements and texts."""

    __slots__ = ("tag", "attributes", "children", "shown")

    def __init__(self, tag: str, attributes: str = "", shown: bool = True):
        self.tag, self.attributes, self.shown = tag, attributes, shown
        self.children: list[Element | str] = []

    def attribute(self, name: str) -> str | None:
        for found in ATTRIBUTE.finditer(self.attributes):
            if found[1].lower() == name:
                return unescape(found[2] or found[3] or found[4] or "")
        return None


class StyleSheets:
    """What a page's style sheets say about showing elements with a tag, class or id.

    Rules with other selectors and those inside of @media and the like don't count.
    """

    def __init__(self, sheets: list[str]):
        self.rules: dict[str, list[tuple]] = {}
        self.count = 0
        for sheet in sheets:
            for selectors, declarations in self._blocks(re.sub(r"/\*.*?(?:\*/|\Z)", "", sheet, flags=re.S)):
                declared = _declared(declarations)
                for selector in map(str.strip, selectors.split(",") if declared else []):
                    if selector and SIMPLE_SELECTOR.fullmatch(selector):
                        self._add(selector, declared)

    @staticmethod
    def _blocks(sheet: str) -> Iterator[tuple[str, str]]:
        opened: list[str] = []
        for found in re.finditer(r"([^{}]*)([{}]|\Z)", sheet):
            if found[2] == "{":
                opened.append(found[1].rpartition(";")[2].strip())
            elif opened:
                if len(opened) == 1 and not opened[0].startswith("@"):
                    yield opened[0], found[1]
                opened.pop()

    def _add(self, selector: str, declared: list[tuple]) -> None:
        parts = [p if p[0] in ".#" else p.lower() for p in SELECTOR_PART.findall(selector)] or ["*"]
        self.count += 1
        weight = (selector.count("#"), selector.count("."), parts[0][0] not in ".#*", self.count)
        self.rules.setdefault(parts[-1], []).append((weight, frozenset(parts), declared))

    def hide(self, element: Element) -> bool:
        """Whether the element's own style or, where that says nothing, the strongest rule hides it."""
        has = {"*", element.tag}
        if self.rules:
            has.update("." + name for name in (element.attribute("class") or "").split())
            has.add(f"#{element.attribute('id') or ''}")
        rules = [rule for part in has for rule in self.rules.get(part, ()) if rule[1] <= has]
        rules = [(weight, declared) for weight, _, declared in rules]
        if "style" in element.attributes.lower():
            rules.append(((float("inf"),), _declared(element.attribute("style") or "")))
        strongest: dict[str, tuple] = {}
        for weight, declared in rules:
            for name, hides, important, place in declared:
                strongest[name] = max(strongest.get(name, ()), (important, weight, place, hides))
        return any(found[-1] for found in strongest.values())


def _declared(style: str) -> list[tuple[str, bool, bool, int]]:
    """(property, hides, important, place) for what a style says about showing an element."""
    return [
        (name.lower(), (name.lower(), value.lower()) in HIDING, bool(important), place)
        for place, (name, value, important) in enumerate(SHOWING.findall(style))
    ]


def _is_shown(element: Element, sheets: StyleSheets) -> bool:
    tag, written = element.tag, element.attributes.lower()
    if tag in NEVER_SHOWN or tag == "dialog" and element.attribute("open") is None:
        return False
    if "hidden" in written and element.attribute("hidden") is not None:
        return False
    return not ((sheets.rules or "style" in written) and sheets.hide(element))


def parse(html: str) -> Element:
    """The tree of a page. Elements nested deeper than ``DEEPEST`` become siblings."""
    root, written = _tree(html, StyleSheets([]))
    sheets = StyleSheets(written)
    return _tree(html, sheets)[0] if sheets.rules else root  # a sheet also holds for what stands before it


def _tree(html: str, sheets: StyleSheets) -> tuple[Element, list[str]]:
    """The tree of a page and the texts of its style sheets."""
    root, written = Element("html"), []
    stack = [root]

    def close(ends: set, fences: set) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            tag = stack[depth].tag
            if tag in fences:
                return
            if tag in ends:
                lowest = depth
                while lowest > 1 and stack[lowest - 1].tag in ends:
                    lowest -= 1
                del stack[lowest:]
                return

    def add_text(text: str) -> None:
        if stack[-1].tag == "head" and text.strip():
            stack.pop()
        if text and stack[-1].shown:
            stack[-1].children.append(unescape(text) if "&" in text else text)

    at = 0
    while found := TAG.search(html, at):
        add_text(html[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            _close_named(stack, tag)
            continue
        if tag in CLOSES_PARAGRAPH:
            close({"p"}, {"table", "td", "th", "button", "caption"})
        if tag in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[tag])
        elif tag not in IN_HEAD and stack[-1].tag == "head":
            stack.pop()
        if tag in ("html", "body"):
            continue
        if found[3].endswith("/>") and tag not in VOID and (tag in DRAWN or any(e.tag in DRAWN for e in stack)):
            continue  # only in drawings and formulas does a slash end an element
        element = Element(tag, found[3][:-1])
        element.shown = stack[-1].shown and _is_shown(element, sheets)
        if tag in UNREAD:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])|\Z", re.I).search(html, at)
            if element.shown:
                element.children.append(unescape(html[at : end.start()]))
            if tag == "style" and (element.attribute("media") or "all").strip().lower() in ("all", "screen"):
                written.append(html[at : end.start()])
            at = end.start()
        if element.shown:
            stack[-1].children.append(element)
        if tag not in VOID and tag not in UNREAD and len(stack) < DEEPEST:
            stack.append(element)
    add_text(html[at:])
    return root, written


def _close_named(stack: list[Element], tag: str) -> None:
    """Close the innermost open ``tag``; one inside a sentence doesn't close the blocks it holds."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag:
            del stack[depth:]
            return
        if stack[depth].tag in BLOCK and tag not in BLOCK or stack[depth].tag == "table" and tag != "table":
            return


class Layout:
    """Lines of text, with spaces and empty lines only where something follows."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space = False
        self.gap = 0

    def text(self, text: str) -> None:
        if not (words := SPACE.sub(" ", text)):
            return
        self.space |= words[0] == " " and bool(self.line)
        core = words.strip(" ")
        if core:
            self._begin()
            self.line.append(f" {core}" if self.space else core)
            self.space = words[-1] == " "

    def _begin(self) -> None:
        if not self.line and self.lines:
            self.lines += [""] * self.gap
        self.gap = 0

    def block(self, gap: int) -> None:
        """End the line; ``gap`` empty lines part it from what follows, if anything does."""
        if self.line:
            self.lines.append("".join(self.line).replace("\xa0", " "))
            self.line = []
        self.space = False
        self.gap = max(self.gap, gap)

    def whole(self, lines: list[str]) -> None:
        """Lines that keep their spaces."""
        if lines:
            self.block(0)
            self._begin()
            self.lines += lines


def render(element: Element) -> list[str]:
    layout = Layout()
    _write(element, layout)
    layout.block(0)
    return layout.lines


def _write(element: Element, layout: Layout) -> None:
    number = int(start) if (start := element.attribute("start") or "").isdecimal() else 1
    for child in element.children:
        if isinstance(child, str):
            layout.text(child)
            continue
        tag = child.tag
        if tag == "br":
            if layout.line:
                layout.block(0)
            else:
                layout.gap = max(layout.gap, 1)
            continue
        block = tag in BLOCK
        gap = int(tag in APART and element.tag != "li")
        if block:
            layout.block(gap)
        if tag == "pre":
            text = _plain_text(child).removesuffix("\n")
            first = child.children[0] if child.children else None
            if isinstance(first, str) and first.startswith("\n"):  # only the one right after the tag isn't shown
                text = text.removeprefix("\n")
            layout.whole([line.rstrip() for line in text.split("\n")])
        elif tag == "table":
            layout.whole(_table(child))
        elif tag == "li":
            marker = f"{number}. " if element.tag == "ol" else "- "
            number += 1
            lines = render(child)
            layout.whole([(marker if i == 0 else " " * len(marker) if line else "") + line for i, line in enumerate(lines)])
        elif tag == "details" and child.attribute("open") is None:
            for part in child.children:
                if isinstance(part, Element) and part.tag == "summary":
                    _write(part, layout)
        else:
            _write(child, layout)
        if block:
            layout.block(gap)


def _plain_text(element: Element) -> str:
    return "".join(
        c if isinstance(c, str) else "\n" if c.tag == "br" else _plain_text(c) for c in element.children
    )


def _span(cell: Element, name: str, most: int) -> int:
    written = (cell.attribute(name) or "").strip()
    return min(int(written[:9]), most) if written.isascii() and written.isdecimal() else 1


def _table(table: Element) -> list[str]:
    """Rows with their cells in columns; what is in the table but in no cell comes first."""
    outside, sections = Element("div"), [[]]
    for part in table.children:
        whole = isinstance(part, Element) and part.tag in ("thead", "tbody", "tfoot")
        if whole:
            sections.append([])
        loose = None
        for child in part.children if whole else [part]:
            if isinstance(child, Element) and child.tag == "tr":
                sections[-1].append([c for c in child.children if isinstance(c, Element)])
                outside.children += [c for c in child.children if isinstance(c, str)]
                loose = None
            elif isinstance(child, Element) and child.tag in ("td", "th"):
                if loose is None:
                    sections[-1].append(loose := [])
                loose.append(child)
            else:
                outside.children.append(child)
        if whole:
            sections.append([])
    cells = [placed for rows in sections for placed in _placed(rows)]
    return render(outside) + _aligned(cells)


def _placed(rows: list[list[Element]]) -> Iterator[list[tuple[int, int, list[str]]]]:
    """For each row of a section its cells as (first column, column after it, lines), beside cells that reach down to it."""
    reaching: list[tuple[int, int, int]] = []  # first column, column after it, row after it
    for number, row in enumerate(rows):
        reaching = sorted(r for r in reaching if r[2] > number)
        column, passed, placed, further = 0, 0, [], []
        for cell in row:
            while passed < len(reaching) and reaching[passed][0] <= column:
                column = max(column, reaching[passed][1])
                passed += 1
            end = column + (_span(cell, "colspan", MOST_COLUMNS) or 1)
            down = _span(cell, "rowspan", MOST_ROWS) or len(rows)  # 0: to the end of the section
            if down > 1:
                further.append((column, end, number + down))
            placed.append((column, end, render(cell)))
            column = end
        reaching += further
        yield placed


def _aligned(rows: list[list[tuple[int, int, list[str]]]]) -> list[str]:
    """The rows' lines, with all cells of a column below each other, however long its longest cell is."""
    widths: dict[int, dict[int, int]] = {}
    for row in rows:
        for column, end, lines in row:
            ends = widths.setdefault(column, {})
            ends[end] = max([ends.get(end, 0), *map(len, lines)])
    starts = dict.fromkeys(sorted({*widths, *(end for ends in widths.values() for end in ends)}), 0)
    at = 0
    for column in starts:
        starts[column] = at = max(at, starts[column])
        for end, width in widths.get(column, {}).items():
            starts[end] = max(starts[end], at + width + 2)
    found = []
    for row in rows:
        for i in range(max((len(lines) for _, _, lines in row), default=0)):
            line = ""
            for column, _, lines in row:
                if i < len(lines) and lines[i]:
                    line = (line + "  " if line else "").ljust(starts[column]) + lines[i]
            found.append(line)
    return found


def page_text(html: str | None) -> str:
    """All visible text of a page; null and empty pages have none."""
    return "\n".join(render(parse((html or "").replace("\r\n", "\n")))).strip("\n")


def page_texts(pages: DataFrame) -> DataFrame:
    """For each row of ``pages`` (page_id, html): page_id and the page's visible ``text``. Other columns are ignored."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, texts, size = 0, [], 0
            for at, html in enumerate(batch.column("html"), 1):
                texts.append(page_text(html.as_py()))
                size += len(texts[-1])
                if size > BATCH_CHARACTERS or at == batch.num_rows:  # aligned tables can be far longer than their pages
                    ids = batch.column("page_id").slice(done, len(texts))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(texts, pa.string())], names=["page_id", "text"])
                    done, texts, size = at, [], 0

    return pages.select(F.col("page_id").cast("long"), F.col("html").cast("string")).mapInArrow(
        extract, "page_id long, text string"
    )


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of all web pages."""
    return page_texts(read_table(spark, data_dir, "pages"))
