"""A minimal DOM built on the standard library's HTML parser, used to verify the Spark expressions."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = {"br", "hr", "img", "input", "meta", "link", "col"}
TABLE_SECTION_TAGS = {"thead", "tbody", "tfoot"}
HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
BLOCK_TAGS = {
    "div",
    "p",
    "ul",
    "li",
    "nav",
    "footer",
    "hr",
    "table",
    "td",
    "th",
    "tr",
    *HEADING_TAGS,
}
ALLOWED_PARENTS = {
    "td": {"tr", *TABLE_SECTION_TAGS, "table"},
    "th": {"tr", *TABLE_SECTION_TAGS, "table"},
    "tr": {*TABLE_SECTION_TAGS, "table"},
    **{tag: {"table"} for tag in (*TABLE_SECTION_TAGS, "caption")},
}


@dataclass(eq=False)
class Element:
    tag: str
    attributes: list = field(default_factory=list)
    parent: "Element | None" = None
    children: list = field(default_factory=list)
    start: int = 0
    inner_html: str = ""

    def get(self, name):
        return next(
            (value or "" for key, value in self.attributes if key == name), None
        )

    @property
    def classes(self):
        return (self.get("class") or "").split()

    def descendants(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def first(self, predicate):
        return next(filter(predicate, self.descendants()), None)

    def first_of_class(self, name):
        return self.first(lambda element: name in element.classes)

    def enclosing(self, tag):
        parent = self.parent
        return parent if parent is None or parent.tag == tag else parent.enclosing(tag)


def text(node):
    return node if isinstance(node, str) else "".join(map(text, node.children))


def sole_text(node):
    if node is None or isinstance(node, str):
        return node
    return sole_text(node.children[0]) if len(node.children) == 1 else None


def parse(html):
    builder = TreeBuilder(html)
    builder.feed(html)
    builder.close()
    builder.close_from(1, len(html))
    return builder.open[0]


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.html = html
        self.open = [Element("#document")]
        self.line_starts = [0] + [
            offset + 1 for offset, character in enumerate(html) if character == "\n"
        ]

    def position(self):
        line, column = self.getpos()
        return self.line_starts[line - 1] + column

    def close_from(self, depth, end):
        for element in self.open[depth:]:
            element.inner_html = self.html[element.start : end]
        del self.open[depth:]

    def innermost(self, tags, barriers=("table",)):
        """Return the depth of the innermost open element in `tags`, or 0 if none is found before a barrier tag."""
        for depth in reversed(range(len(self.open))):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in barriers:
                break
        return 0

    def close_innermost(self, tags, barriers=("table",)):
        if depth := self.innermost(tags, barriers):
            self.close_from(depth, self.position())

    def push(self, tag, attributes, start):
        element = Element(tag, attributes, self.open[-1], start=start)
        self.open[-1].children.append(element)
        if tag not in VOID_TAGS and tag != "#comment":
            self.open.append(element)

    def handle_starttag(self, tag, attrs):
        if parent_depth := self.innermost(ALLOWED_PARENTS.get(tag, ())):
            self.close_from(parent_depth + 1, self.position())
        if tag == "li":
            self.close_innermost({"li"}, barriers={"ul", "table"})
        if tag in BLOCK_TAGS:
            self.close_innermost({"p"})
        if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
            self.close_innermost(HEADING_TAGS)
        if tag in ("td", "th") and self.open[-1].tag != "tr":
            self.push("tr", [], self.position())
        source = self.get_starttag_text()
        # The standard parser decodes the `&reg` of `&reg=2` in an attribute; a browser does not.
        escaped = re.sub(r"&(?=[A-Za-z0-9]+=)", "&amp;", source)
        attributes = (
            attrs if escaped == source else parse(escaped).children[0].attributes
        )
        self.push(tag, attributes, self.position() + len(source))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in ("body", "html"):
            self.close_from(1, self.position())
        elif tag in BLOCK_TAGS or tag in ALLOWED_PARENTS:
            self.close_innermost(HEADING_TAGS if tag in HEADING_TAGS else {tag})
        else:
            self.close_innermost({tag}, barriers=BLOCK_TAGS)

    def handle_data(self, data):
        children = self.open[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)

    def handle_comment(self, data):
        self.push("#comment", [], 0)
