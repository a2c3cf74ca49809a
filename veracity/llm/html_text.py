"""Visible text of web pages, laid out as a browser would space it."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veracity.llm import words

#: Bytes of pages that are laid out at a time.
PART_BYTES = 1 << 21

#: A name and perhaps a value. Only right after the equals sign does a quote open a quoted value; elsewhere it is an ordinary character.
ATTRIBUTE = r"""[^ \t\n\f\r/>][^ \t\n\f\r/>=]*+(?:[ \t\n\f\r]*+=[ \t\n\f\r]*+(?:"[^"]*+"?+|'[^']*+'?+|[^ \t\n\f\r>]*+))?+"""
ATTRIBUTES = re.compile(ATTRIBUTE)
#: Tags without these words need no look at their attributes.
TELLING = re.compile("hidden|style|colspan", re.I)
#: A comment (an empty one may end in its own opening dashes), a declaration, or a tag with its attributes; what is not closed runs to the end.
MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+(?:>|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[ \t\n\f\r/]++|{ATTRIBUTE})*+)(?:>|\Z)""", re.S
)
#: Declarations that hide an element, but not properties whose names only end alike, such as backface-visibility.
HIDING = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
SPACES = re.compile(r"[ \t\n\f\r]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is text up to their own end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes noscript".split())
UNSEEN = frozenset("head title script style template noscript noembed noframes iframe datalist audio video canvas object map".split())
HEAD_ONLY = frozenset("base link meta title style script template noscript".split())
#: Blocks with an empty line around them, and those that only begin a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr menu fieldset".split())
BLOCKS = SPACED | frozenset(
    "html body address article aside center dd details dialog dir div dt figcaption footer form header hgroup legend li main nav option search section summary tr caption thead tbody tfoot td th".split()
)
#: A start tag ends the nearest of these elements that is open, unless one of the others lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    **{part: ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}) for part in ("thead", "tbody", "tfoot")},
}
ENDS_PARAGRAPH = BLOCKS - {"html", "body", "option", "tr", "caption", "thead", "tbody", "tfoot", "td", "th"}
PARAGRAPH_KEPT_BY = {"table", "td", "th", "caption", "button", "object"}


@dataclass
class Node:
    name: str
    hidden: bool = False
    span: int = 1
    inside: list = field(default_factory=list)


@dataclass
class Block:
    """Finished lines; ``gap`` empty lines keep them from what is around."""

    name: str
    lines: list[str]
    gap: int = 0
    span: int = 1


BREAK = object()


def attributes(rest: str) -> dict[str, str]:
    """The values by name in lower case; of repeated names the first counts."""
    found: dict[str, str] = {}
    for attribute in ATTRIBUTES.findall(rest) if TELLING.search(rest) else ():
        # an equals sign at the very beginning belongs to the name
        name, _, value = attribute[1:].partition("=")
        value = value.strip(" \t\n\f\r")
        found.setdefault((attribute[0] + name).rstrip(" \t\n\f\r").lower(), html.unescape(value.strip(value[0]) if value[:1] in ("'", '"') else value))
    return found


def tree(page: str) -> list[Node]:
    """All elements, parents before children; text is a string, and a list of lines where spaces count."""
    root = Node("html")
    nodes, open_nodes, at, in_head = [root], [root], 0, False
    depth: Counter[str] = Counter()

    def add(node: Node, into: bool = False) -> None:
        open_nodes[-1].inside.append(node)
        nodes.append(node)
        if into:
            open_nodes.append(node)
            depth[node.name] += 1

    def close(names: set[str], kept_by: set[str]) -> None:
        for i in range(len(open_nodes) - 1, 0, -1) if any(depth[n] for n in names) else ():
            if open_nodes[i].name in names:
                depth.subtract(n.name for n in open_nodes[i:])
                del open_nodes[i:]
                return
            if open_nodes[i].name in kept_by:
                return

    def text(piece: str) -> None:
        if piece:
            piece = html.unescape(piece)
            spaced = depth["pre"] or depth["textarea"]
            open_nodes[-1].inside.append(piece.replace("\r\n", "\n").split("\n") if spaced else piece)

    while at < len(page):
        found = MARKUP.search(page, at)
        piece = page[at : found.start() if found else len(page)]
        if in_head and piece.strip():
            close({"head"}, set())
            in_head = False
        text(piece)
        if not found:
            break
        at, name = found.end(), (found["name"] or "").lower()
        if not name:
            continue
        if found["end"]:
            if name == "p" and not depth["p"]:
                add(Node("p"))
            elif name == "br":
                open_nodes[-1].inside.append(BREAK)
            elif name not in ("html", "body"):
                close({name}, {"table", "td", "th"} - {name} if name not in ("table", "tr", "thead", "tbody", "tfoot") else {"table"} - {name})
                in_head &= name != "head"
            continue
        if name in ("html", "body"):
            in_head = False
            close({"head"}, set())
            continue
        if in_head and name not in HEAD_ONLY:
            close({"head"}, set())
            in_head = False
        if name in ENDS:
            close(*ENDS[name])
        if name in ("tr", "thead", "tbody", "tfoot"):
            close({"td", "th", "tr"} if name != "tr" else {"tr"}, {"table"})
        if name in ENDS_PARAGRAPH:
            close({"p"}, PARAGRAPH_KEPT_BY)
        if name == "br":
            open_nodes[-1].inside.append(BREAK)
            continue
        has = attributes(found["rest"])
        span = re.match(r"\s*(\d{1,3})", has.get("colspan", "")) if name in ("td", "th") else None
        node = Node(name, name in UNSEEN or "hidden" in has or bool(HIDING.search(has.get("style", ""))), max(1, int(span[1])) if span else 1)
        if name in ("td", "th") and open_nodes[-1].name in ("table", "thead", "tbody", "tfoot"):
            add(Node("tr"), into=True)
        add(node, into=name not in VOID)
        in_head |= name == "head"
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>]|\Z)", re.I).search(page, at)
            stop = end.start() if end else len(page)
            if not node.hidden:
                node.inside.append(html.unescape(page[at:stop]).split("\n"))
            at = stop
    return nodes


def flow(inside: list) -> list[str]:
    """Lines of text and blocks one below the other. Spaces collapse, and the wider of two gaps counts."""
    lines: list[str] = []
    run: list[str] = []
    gap = 0

    def put(new: list[str], before: int, after: int) -> None:
        nonlocal gap
        if new:
            if lines:
                lines.extend([""] * max(gap, before))
            lines.extend(new)
            gap = after

    def end_run() -> None:
        if run:
            put([s for s in (SPACES.sub(" ", part).strip(" ") for part in "".join(run).split("\0")) if s], 0, 0)
            run.clear()

    for piece in inside:
        if piece is BREAK:
            run.append("\0")
        elif isinstance(piece, str):
            run.append(piece.replace("\0", ""))
        elif isinstance(piece, list):
            end_run()
            put([line.rstrip() for line in piece] if any(map(str.strip, piece)) else [], 0, 0)
        else:
            end_run()
            if piece.lines:
                put(piece.lines, piece.gap, piece.gap)
            else:
                gap = max(gap, piece.gap)
    end_run()
    return lines


def listed(node: Node, inside: list) -> list:
    """Items get a dash or their number, and further lines stand below their text."""
    number, out = 0, []
    for piece in inside:
        if isinstance(piece, Block) and piece.name == "li" and piece.lines:
            number += 1
            mark = f"{number}. " if node.name == "ol" else "- "
            piece = Block("item", [mark + piece.lines[0], *(" " * len(mark) + line if line else "" for line in piece.lines[1:])])
        out.append(piece)
    return out


def aligned(inside: list) -> list:
    """Rows with each column as wide as its widest cell, two spaces apart; a cell over several columns widens none."""
    rows = [[c for c in piece.lines if isinstance(c, Block)] for piece in inside if isinstance(piece, Block) and piece.name == "row"]
    widths: dict[int, int] = {}
    for row in rows:
        column = 0
        for cell in row:
            if cell.span == 1:
                widths[column] = max(widths.get(column, 0), *map(len, cell.lines or [""]))
            column += cell.span
    out = []
    for piece in inside:
        if not (isinstance(piece, Block) and piece.name == "row"):
            out.append(piece)
            continue
        lines = []
        for i in range(max((len(c.lines) for c in piece.lines), default=0)):
            line, column = "", 0
            for cell in piece.lines:
                width = sum(widths.get(c, 0) + 2 for c in range(column, column + cell.span))
                line += (cell.lines[i] if i < len(cell.lines) else "").ljust(width - 2) + "  "
                column += cell.span
            lines.append(line.rstrip())
        out.append(Block("line", [line for line in lines if line]))
    return out


def visible_text(page: str) -> str:
    """The text that a reader sees, from the innermost elements outwards."""
    done: dict[int, list] = {}
    nodes = tree(page)
    for node in reversed(nodes):
        inside = [] if node.hidden else [p for piece in node.inside for p in (done.pop(id(piece)) if isinstance(piece, Node) else [piece])]
        if node.name in ("td", "th"):
            inside = [Block("cell", flow(inside), 0, node.span)]
        elif node.name == "tr":
            cells = [p for p in inside if isinstance(p, Block) and p.name == "cell"]
            inside = [*(p for p in inside if not (isinstance(p, Block) and p.name == "cell")), Block("row", cells)]
        elif node.name in ("thead", "tbody", "tfoot"):
            pass
        elif node.name in BLOCKS:
            inside = aligned(inside) if node.name == "table" else listed(node, inside) if node.name in ("ul", "ol", "menu", "dir") else inside
            inside = [Block(node.name, flow(unrowed(inside)), int(node.name in SPACED))]
        done[id(node)] = inside
    return "\n".join(done[id(nodes[0])][0].lines)


def unrowed(inside: list) -> list:
    """Rows and cells outside of a table are plain lines."""
    return [p for piece in inside for p in (piece.lines if isinstance(piece, Block) and piece.name == "row" else [piece])]


def extract_text(pages: DataFrame, id: str = "page_id", markup: str = "html") -> DataFrame:
    """Lay out every page: paragraphs apart, list items marked, table columns aligned, hidden parts left out.

    Returns ``id`` and ``text``, one row for each row of ``pages``. Null markup gives a null text, and a page without visible text
    an empty one. Markup that is cut off or nested wrongly is closed as browsers do. Other columns are not read.
    """
    kind = pages.schema[id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in words.parts(batch["html"], PART_BYTES):
                texts = [None if page is None else visible_text(page) for page in batch["html"].slice(a, b - a).to_pylist()]
                yield pa.record_batch({"id": batch["id"].slice(a, b - a), "text": pa.array(texts, pa.string())})

    rows = pages.select(F.col(id).alias("id"), F.col(markup).alias("html"))
    return rows.mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id)


def page_texts(spark, root: str) -> DataFrame:
    """The visible text of each web page."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet"))
