"""A simple reference parser for HTML tables, built on the standard library's tokenizer."""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import count, product


@dataclass
class Cell:
    tag: str
    down: int
    wide: int
    text: str = ""


@dataclass
class Table:
    is_hidden: bool
    rows: list[tuple[str | None, list[Cell]]] = field(default_factory=list)
    has_thead: bool = False
    section: str | None = None
    row: list[Cell] | None = None
    cell: Cell | None = None

    def begin_row(self) -> None:
        self.row = []
        self.rows.append((self.section, self.row))

    def places(self) -> dict[tuple[int, int], tuple[bool, str]]:
        grid, is_header, only_th = {}, [], True
        for y, (section, cells) in enumerate(self.rows):
            only_th = only_th and all(cell.tag == "th" for cell in cells)
            is_header.append(
                section == "thead" if self.has_thead else only_th and bool(cells)
            )
            for cell in cells:
                x = next(x for x in count() if (y, x) not in grid)
                for coord in product(
                    range(y, min(y + cell.down, len(self.rows))),
                    range(x, x + cell.wide),
                ):
                    grid.setdefault(coord, " ".join(cell.text.split()))
        return {coord: (is_header[coord[0]], text) for coord, text in grid.items()}


class ReferenceTableParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.tables: list[Table] = []
        self.unclosed = [Table(is_hidden=False)]

    def handle_starttag(self, tag, attrs):
        table, attributes = self.unclosed[-1], dict(attrs)
        if tag == "table":
            self.unclosed.append(
                Table(table.is_hidden or "none" in attributes.get("style", ""))
            )
            self.tables.append(self.unclosed[-1])
            return
        self.handle_endtag(tag)
        if tag in ("thead", "tbody"):
            table.section, table.has_thead = tag, table.has_thead or tag == "thead"
        if tag == "tr" or (tag in ("td", "th") and table.row is None):
            table.begin_row()
        if tag in ("td", "th"):
            table.cell = Cell(
                tag,
                int(attributes.get("rowspan", 1)),
                int(attributes.get("colspan", 1)),
            )
            table.row.append(table.cell)

    def handle_endtag(self, tag):
        table = self.unclosed[-1]
        if tag == "table" and len(self.unclosed) > 1:
            self.unclosed.pop()
        if tag in ("thead", "tbody"):
            table.section = None
        if tag in ("thead", "tbody", "tr"):
            table.row = None
        if tag in ("thead", "tbody", "tr", "td", "th"):
            table.cell = None

    def handle_data(self, data):
        cell = self.unclosed[-1].cell
        if cell and self.cdata_elem not in ("script", "style"):
            cell.text += data


def parse_reference_tables(html: str) -> list[dict[tuple[int, int], tuple[bool, str]]]:
    """Return a mapping of (row, column) to (is_header, text) for each visible, non-empty table."""
    parser = ReferenceTableParser()
    parser.feed(html)
    parser.close()
    grids = (table.places() for table in parser.tables if not table.is_hidden)
    return [grid for grid in grids if any(text for _, text in grid.values())]
