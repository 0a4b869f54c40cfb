"""Parse HTML into leaf blocks, each with its text and the tags and roles on its DOM path."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Tag names and class, id or role attribute keywords that indicate each semantic role.
ROLE_WORDS = {
    "content": "article main content post entry story",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar",
    "header": "header masthead topbar banner",
    "footer": "footer copyright contentinfo",
    "sidebar": "aside sidebar widget related recommended popular complementary",
    "advert": "ad ads advert advertisement sponsor sponsored promo",
    "notice": "cookie cookies consent notice alert popup modal dialog newsletter subscribe",
    "comments": "comment comments reply replies respond discussion",
    "share": "share sharing social",
    "form": "form button search login signup",
}

# Ancestor tags that are informative when classifying a block.
PATH_TAGS = "p h1 h2 h3 h4 li ul ol dd blockquote pre figcaption table td".split()

_ROLE_BY_WORD = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}
_INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
# An inline element with one of these roles is not part of the surrounding sentence.
_INSET_ROLES = {"advert", "notice", "comments", "share"}
_VOID_INLINE_TAGS = {"img", "wbr"}
_VOID_TAGS = set("area base br col embed hr input link meta param source track".split())
_NON_RENDERED_TAGS = set("template noscript iframe svg select".split())
_DOCUMENT_TAGS = {"html", "head", "body"}
# These elements only structure body text, so they inherit their parent's container.
_TEXT_FLOW_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Matches a comment, raw text element, tag or declaration. As in a browser, an unterminated token
# extends to the end of the page, which keeps parsing linear even for malformed HTML.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)[^>]*+>?|\Z)
      | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)\s*+(?:=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
# Used to truncate numeric character references: eight digits already exceed the Unicode range,
# and Python refuses to parse integers with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names such as `has-sidebar` describe the layout, not the element.
_LAYOUT_NAME = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S+")
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|id|role|hidden|style)\b", re.IGNORECASE)
# Words for user comments in English, German, French and Spanish, and comment section headings
# such as "3 comments" or "Leave a reply".
_THREAD_WORD = "comments?|repl(?:y|ies)|kommentare?|commentaires?|comentarios?"
_THREAD_TITLE = re.compile(
    rf"""(?P<bare>{_THREAD_WORD}):?
      | (?:{_THREAD_WORD})\ ?\(\d+\)
      | (?:\d[\d,.]*|no|one|readers?'?|user|leave\ a)\ (?:{_THREAD_WORD}|responses?):?""",
    re.IGNORECASE | re.VERBOSE,
)
_SUBHEADING_TAGS = {"h2", "h3", "h4", "h5", "h6"}


class Element(NamedTuple):
    """An open element with its `PATH_TAGS` and roles, including those inherited from ancestors."""

    tag: str
    tags: frozenset[str]
    roles: frozenset[str]
    depth: int
    container: int
    unseen: bool


class Block(NamedTuple):
    """The text between two block boundaries, with its count of link text characters."""

    text: str
    element: Element
    linked: int


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return visible blocks in page order, with entities decoded and whitespace collapsed."""
    reader, position = _BlockReader(), 0
    for token in _MARKUP.finditer(html):
        reader.text(html[position : token.start()])
        position = token.end()
        tag = token["tag"]
        attributes = token["attributes"]
        if tag and not token["closes"]:
            reader.start(tag.lower(), attributes)
        if tag and (token["closes"] or _is_self_closing(tag, attributes)):
            reader.end(tag.lower())
    reader.text(html[position:])
    return reader.finish()


def markup_labels(blocks: list[Block]) -> list[float]:
    """Derive weak labels from the markup: 1 for main text, 0 for boilerplate, NaN if unknown.

    If a page marks up its main text, blocks with no role are boilerplate, except `h1` headings.
    """

    def label_from_roles(element: Element) -> float | None:
        boilerplate = element.roles - (
            {"content", "header"} if element.tag == "h1" else {"content"}
        )
        return (
            float("content" in element.roles and not boilerplate)
            if element.roles
            else None
        )

    labels = [label_from_roles(block.element) for block in blocks]
    has_main_text = 1.0 in labels
    return [
        (
            label
            if label is not None
            else (0.0 if has_main_text and block.element.tag != "h1" else float("nan"))
        )
        for block, label in zip(blocks, labels)
    ]


def _is_self_closing(tag: str, attributes: str) -> bool:
    """Check whether a start tag ends in a slash that is not part of a value such as `href=/a/`.

    Ambiguous non-rendered tags count as self-closing, since leaving one open would hide the
    content after it.
    """
    if not attributes.endswith("/"):
        return False
    pairs = _ATTRIBUTE.findall(attributes)
    return tag.lower() in _NON_RENDERED_TAGS or not (
        pairs and pairs[-1][1].endswith("/")
    )


def _parse_roles_and_hidden(attributes: str) -> tuple[set[str], bool]:
    """Return the roles indicated by an element's attributes and whether the element is hidden."""
    if not _RELEVANT_ATTRIBUTE.search(attributes):
        return set(), False
    values = {
        key.lower(): value.strip("'\"") for key, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role"))
    words = map(str.lower, _NAME_WORD.findall(_LAYOUT_NAME.sub("", names)))
    hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return {_ROLE_BY_WORD[word] for word in words if word in _ROLE_BY_WORD}, hidden


class _BlockReader:
    """Tracks the stack of open elements and splits text at non-inline element boundaries.

    An inset is an inline element that is hidden or has one of the `_INSET_ROLES`, such as an
    advert. It forms a separate block without splitting the surrounding text.
    """

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [Element("body", frozenset(), frozenset(), 0, 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = self._containers = 0
        self._link_depth: int | None = None
        self._interrupted: list[tuple[list[str], int]] = []

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._link_depth = len(self._open)
        if tag in _INLINE_TAGS:
            if tag not in _VOID_INLINE_TAGS and (
                self._open_tags[tag] or self._is_inset(attributes)
            ):
                self._interrupted.append((self._pieces, self._linked))
                self._pieces, self._linked = [], 0
                self._push(tag, attributes)
            return
        if tag not in _NON_RENDERED_TAGS:
            self.end_block()
            if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
                return
            if (
                tag == "p"
                and self._open[-1].tag in _INLINE_TAGS
                and self._open[-2].tag == "p"
            ):
                self._pop()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        self._push(tag, attributes)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = None
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].unseen:
            text = (
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._pieces.append(text)
            self._linked += len(text.strip()) if self._link_depth is not None else 0

    def finish(self) -> list[Block]:
        """Close any remaining open elements and return all blocks."""
        while self._open:
            self._pop()
        return self.blocks

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                if self._opens_thread(text):
                    self._open[-2:] = [
                        element._replace(roles=element.roles | {"comments"})
                        for element in self._open[-2:]
                    ]
                self.blocks.append(
                    Block(text, self._open[-1], min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0

    def _is_inset(self, attributes: str) -> bool:
        """Check whether an inline element is hidden or has an inset role.

        Roles are ignored inside `pre`, where a class such as `comment` is only syntax highlighting.
        """
        roles, hidden = _parse_roles_and_hidden(attributes)
        return hidden or bool(roles & _INSET_ROLES) and "pre" not in self._open[-1].tags

    def _opens_thread(self, text: str) -> bool:
        """Check whether this heading marks the rest of its container as a comment thread.

        A bare "Comments" may be an article section, so it only counts at the start of a container.
        """
        heading = self._open[-1]
        if heading.tag not in _SUBHEADING_TAGS or not (
            title_match := _THREAD_TITLE.fullmatch(text)
        ):
            return False
        is_first = (
            not self.blocks or self.blocks[-1].element.container < heading.container
        )
        return is_first or not title_match["bare"]

    def _push(self, tag: str, attributes: str) -> None:
        parent, (own_roles, hidden) = self._open[-1], _parse_roles_and_hidden(
            attributes
        )
        invisible = parent.unseen or tag in _NON_RENDERED_TAGS or hidden
        # Ancestors of `main`, and a form around an `article`, are only layout: drop their roles.
        inherited = frozenset() if tag == "main" else parent.roles
        inherited = inherited - {"form"} if tag == "article" else inherited
        roles = inherited.union(
            own_roles, [_ROLE_BY_WORD[tag]] if tag in _ROLE_BY_WORD else []
        )
        self._containers += 1
        container = parent.container if tag in _TEXT_FLOW_TAGS else self._containers
        tags = parent.tags | {tag} if tag in PATH_TAGS else parent.tags
        self._open.append(
            Element(tag, tags, roles, len(self._open), container, invisible)
        )
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        if self._link_depth == len(self._open):
            self._link_depth = None
        if self._open[-1].tag not in _NON_RENDERED_TAGS:
            self.end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        if tag in _INLINE_TAGS:
            self._pieces, self._linked = self._interrupted.pop()
        return tag
