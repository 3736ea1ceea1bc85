"""Web pages as trees of text blocks, and the alignment of two such trees.

A page is kept as parallel lists in page order: ``depths`` and ``tags`` of its block
elements, and ``texts``, null for an element without text of its own. What a reader would
never count as the article by its markup alone is left out while reading: scripts, menus,
forms, adverts, comments and the like.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Elements whose content is never part of an article.
LEFT_OUT = frozenset(
    "head title script style noscript template iframe object svg canvas audio video form button select textarea "
    "nav footer aside dialog menu".split()
)
BLOCKS = frozenset(
    "html body main article section div header hgroup h1 h2 h3 h4 h5 h6 p pre blockquote address figure figcaption "
    "ul ol li dl dt dd table caption thead tbody tfoot tr td th details summary fieldset center hr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# An element of these tags ends when one of the listed tags begins.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "head": {"body"},
    "p": BLOCKS | {"form", "nav", "footer", "aside", "menu", "dialog"},
}
# These do not end elements outside the table or list that they stand in.
SCOPES = frozenset("ul ol dl table".split())

# Names of classes and ids that mark parts beside the article, alone or as part of a name.
_ASIDE = re.compile(
    r"(?!(?:has|with|no)[-_])(?:\S*[-_])?"
    r"(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|sidebar|menu|navbar|navigation|nav|breadcrumbs?|footer|masthead|"
    r"cookies?|consent|gdpr|notice|comments?|disqus|share|sharing|social|related|newsletter|subscribe|signup|popup|modal)"
    r"(?:[-_]\S*)?",
    re.I,
)
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())

# Elements nested deeper than this count as siblings at this depth.
MOST_DEPTH = 60


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []  # open elements, and whether each is left out
        self.hidden = 0
        self.within = {"article": 0, "main": 0, "a": 0}
        self.rows: list[list] = []  # depth, tag, text, rank of its surroundings
        self.run: list[str] = []
        self.linked = True  # all text of the run stands in links

    def handle_starttag(self, tag, attrs):
        for at in range(len(self.open) - 1, -1, -1):
            name = self.open[at][0]
            if tag in ENDED_BY.get(name, ()):
                self._pop_to(at)
            elif name in SCOPES or name in ("div", "section", "article"):
                break
        if tag == "br":
            self.run.append(" ")
        if tag in VOID:
            if tag == "hr":
                self._end_run()
            return
        if tag in BLOCKS or tag in LEFT_OUT:
            self._end_run()
        hide = tag in LEFT_OUT or self._beside(tag, dict(attrs))
        self.open.append((tag, hide))
        self.hidden += hide
        if tag in self.within:
            self.within[tag] += 1
        if tag in BLOCKS and not self.hidden:
            self.rows.append([self._depth(), tag, None, 0])

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # a slash does not close an HTML element

    def handle_endtag(self, tag):
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._pop_to(at)
                return
        if tag == "p":
            self._end_run()

    def handle_data(self, data):
        if not self.hidden:
            self.run.append(data)
            if not self.within["a"] and not data.isspace():
                self.linked = False

    def _beside(self, tag: str, attrs: dict) -> bool:
        if tag in ("html", "body", "main"):
            return False
        if tag == "header" and not (self.within["article"] or self.within["main"]):
            return True
        if "hidden" in attrs or attrs.get("aria-hidden") == "true" or (attrs.get("role") or "") in _ASIDE_ROLES:
            return True
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split()
        if tag == "article":  # may carry names such as "post-with-comments"; only a comment itself is one
            return any(n.lower() in ("comment", "reply") for n in names)
        return tag in BLOCKS | {"span", "ins"} and any(_ASIDE.fullmatch(n) for n in names)

    def _depth(self) -> int:
        return min(len(self.open), MOST_DEPTH)

    def _pop_to(self, at: int) -> None:
        while len(self.open) > at:
            self._pop()

    def _pop(self) -> None:
        tag, hide = self.open[-1]
        if tag in BLOCKS or hide:
            self._end_run()
        self.open.pop()
        self.hidden -= hide
        if tag in self.within:
            self.within[tag] -= 1

    def _end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            rank = 3 if self.within["article"] else 2 if self.within["main"] else 0 if self.linked else 1
            last = self.rows[-1] if self.rows else None
            if last and last[2] is None and last[0] == self._depth():
                last[2:] = text, rank
            else:
                self.rows.append([self._depth() + 1, "#", text, rank])
        self.run, self.linked = [], True


def read_page(html: str) -> tuple[list[int], list[str], list[str | None]]:
    """``depths``, ``tags`` and ``texts`` of a page's blocks.

    White space inside a block becomes one space. Where the page marks its article, only
    that is read, else its main part, else all text that does not stand in links alone.
    """
    reader = _Reader()
    reader.feed(html)
    reader.close()
    while reader.open:
        reader._pop()
    reader._end_run()
    best = max((rank for *_, rank in reader.rows), default=0)
    least = best if best >= 2 else 1
    rows = [(depth, tag, text if rank >= least else None) for depth, tag, text, rank in reader.rows]
    return tuple(map(list, zip(*rows))) if rows else ([], [], [])


def grow(depths: list[int], tags: list[str], keys: list[int | None]) -> list:
    """The tree of parallel lists: nodes are ``[tag, key, children]`` under a root without a tag."""
    root = ["", None, []]
    path = [(0, root)]
    for depth, tag, key in zip(depths, tags, keys):
        while path[-1][0] >= depth:
            path.pop()
        node = [tag, key, []]
        path[-1][1][2].append(node)
        path.append((depth, node))
    return root


def match(a: list, b: list) -> tuple[int, list[int]]:
    """Simple tree matching: the most nodes of two trees that pair up under paired parents
    and in the same order, and the keys of pairs whose text is equal. Such a pair counts
    double, so that equal texts find each other among their siblings."""
    same = a[1] is not None and a[1] == b[1]
    left, right = a[2], b[2]
    # Best score and keys for the children up to (i, j), one row of j at a time.
    above = [(0, None)] * (len(right) + 1)
    for x in left:
        row = [(0, None)]
        for j, y in enumerate(right):
            best = above[j + 1] if above[j + 1][0] >= row[j][0] else row[j]
            if x[0] == y[0]:
                if x[2] and y[2]:
                    score, keys = match(x, y)
                else:
                    equal = x[1] is not None and x[1] == y[1]
                    score, keys = 1 + equal, [x[1]] if equal else None
                if above[j][0] + score > best[0]:
                    best = above[j][0] + score, (above[j][1], keys) if keys else above[j][1]
            row.append(best)
        above = row
    score, chain = above[-1]
    found = [a[1]] if same else []
    while chain:
        chain, keys = chain
        found += keys
    return 1 + same + score, found
