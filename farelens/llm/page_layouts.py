"""Generate synthetic training pages by rendering sampled text in varied layouts.

A sample may cover only a few page templates. Surrounding its paragraphs with sidebars, notices
and comment threads exposes the block labeller to boilerplate that those templates lack.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from html import escape

# Typical phrases for each type of boilerplate.
_BOILERPLATE_TEXTS = {
    "notice": [
        "We use cookies to improve your experience.",
        "Subscribe to our newsletter",
    ],
    "advert": ["Advertisement", "Sponsored content", "Buy now and save today only!"],
    "footer": ["© All rights reserved.", "Privacy policy | Terms of use | Contact"],
    "sidebar": [
        "Related articles",
        "Most read",
        "You may also like",
        "About the author",
    ],
    "comments": ["Comments", "Leave a reply", "3 responses"],
    "form": ["Search", "Sign in", "Your email address", "Submit"],
}
# Body text to use when the sample has no paragraphs.
_FALLBACK_TEXT = "The council met on Monday to weigh the plan, and most members spoke in favour of it."


class SyntheticPageGenerator(random.Random):
    """Generate pages whose markup identifies every section, so their labels are unambiguous."""

    def __init__(self, paragraphs: Sequence[str]):
        super().__init__(0)
        self._paragraphs = paragraphs or [
            " ".join([_FALLBACK_TEXT] * count) for count in range(1, 6)
        ]

    def page(self) -> str:
        """Generate one HTML page."""
        before = self._some(
            self._notice, self._header, self._menu, self._advert, self._sidebar
        )
        beside = self._some(
            self._share, self._comments, self._sidebar, self._form, chance=0.3
        )
        after = self._some(
            self._comments, self._sidebar, self._advert, self._form, self._notice
        )
        main_column = self._wrapped(self._article() + beside)
        main_column = self.choice(["{}", "{}", "<main>{}</main>"]).format(main_column)
        return self._wrapped(
            before + main_column + after + self._some(self._footer, chance=0.85)
        )

    def _article(self) -> str:
        headline = f"<h1>{self._words(3, 12)}</h1>"
        parts = [self.choice([headline, headline, f"<header>{headline}</header>", ""])]
        paragraph_template = self.choice(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", "{}<br>"]
        )
        for _ in range(self.choice([1, 2, 3, 5, 8, 12])):
            parts.append(
                paragraph_template.format(
                    self._paragraph() + self._some(self._plug, chance=0.04)
                )
            )
            parts.append(
                self._some(self._subhead, self._list, self._inset, chance=0.07)
            )
            parts.append(
                self._some(self._advert, self._sidebar, self._share, chance=0.04)
            )
        parts.append(self._some(self._comments, self._footer, self._form, chance=0.1))
        return self._named(
            "".join(parts), "article", "main", "div class=post", "td class=content"
        )

    def _subhead(self) -> str:
        return f"<h2>{self._words(2, 8)}</h2>"

    def _list(self) -> str:
        return f"<ul>{self._several(lambda: f'<li>{self._words(2, 15)}</li>')}</ul>"

    def _inset(self) -> str:
        cells = self._several(lambda: f"<td>{self._words(1, 4)}</td>")
        quote = self._named(self._words(5, 40), "blockquote", "pre", "figcaption")
        return self.choice([quote, quote, f"<table><tr>{cells}</tr></table>"])

    def _header(self) -> str:
        title = self._named(self._words(1, 6), "div", "h1", "p")
        return self._named(
            title + self._some(self._links), "header", "div class=masthead"
        )

    def _menu(self) -> str:
        return self._named(self._links(), "nav", "div class=menu")

    def _notice(self) -> str:
        return self._named(
            self._line("notice") + self._some(self._form), "div class=notice"
        )

    def _advert(self) -> str:
        text_ad = self._named(self._words(3, 25), "p class=ad", "div class=ad")
        return self.choice([text_ad, self._named(self._line("advert"), "div class=ad")])

    def _plug(self) -> str:
        text = self.choice(
            [self.choice(_BOILERPLATE_TEXTS["advert"]), self._words(2, 25)]
        )
        return self._named(
            text, "span class=ad", "ins class=ad", "b class=notice", "a class=share"
        )

    def _share(self) -> str:
        return self._named(
            self.choice([self._links(), self._words(2, 6)]), "div class=share"
        )

    def _form(self) -> str:
        return f"<form>{self._line('form')}<button>{self.choice(_BOILERPLATE_TEXTS['form'])}</button></form>"

    def _sidebar(self) -> str:
        body = self._some(
            self._links, lambda: f"<p>{self._paragraph()}</p>", chance=0.7
        )
        return self._named(self._title("sidebar") + body, "aside", "div class=sidebar")

    def _comments(self) -> str:
        author_template = self.choice(["", "<div>{}</div>", "<p><a>{}</a></p>"])
        tag = self.choice(["div", "li", "article"])

        def render_comment() -> str:
            text = self.choice([self._paragraph(), self._words(4, 30)])
            return self._named(
                f"{author_template.format(self._words(1, 3))}<p>{text}</p>", tag
            )

        return self._named(
            self._title("comments") + self._several(render_comment), "div id=comments"
        )

    def _footer(self) -> str:
        inner_html = self._some(self._links) + self._line("footer")
        return self._named(inner_html, "footer", "div id=footer")

    def _links(self) -> str:
        if self.random() < 0.3:
            return (
                f"<div>{self._several(lambda: f'<a>{self._words(1, 2)}</a> | ')}</div>"
            )
        max_words = self.choice([2, 10])
        return f"<ul>{self._several(lambda: f'<li><a>{self._words(1, max_words)}</a></li>')}</ul>"

    def _title(self, kind: str) -> str:
        return self._some(
            lambda: self._named(self.choice(_BOILERPLATE_TEXTS[kind]), "h2", "h3"),
            chance=0.7,
        )

    def _line(self, kind: str) -> str:
        text = self.choice([self.choice(_BOILERPLATE_TEXTS[kind]), self._words(3, 30)])
        return self.choice(["{}", "<p>{}</p>", "<a>{}</a>"]).format(text)

    def _paragraph(self) -> str:
        link = f" <a>{self._words(1, 4)}</a>." if self.random() < 0.15 else ""
        return escape(self.choice(self._paragraphs)) + link

    def _words(self, min_words: int, max_words: int) -> str:
        words = self.choice(self._paragraphs).split(maxsplit=max_words)
        return escape(" ".join(words[: self.randint(min_words, max_words)]))

    def _named(self, inner_html: str, *start_tags: str) -> str:
        start_tag = self.choice(start_tags)
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"

    def _wrapped(self, inner_html: str) -> str:
        depth = self.choice([0, 0, 1, 2])
        return "<div>" * depth + inner_html + "</div>" * depth

    def _some(self, *parts, chance: float = 0.5) -> str:
        return "".join(
            render()
            for render in self.sample(parts, len(parts))
            if self.random() < chance
        )

    def _several(self, render) -> str:
        return "".join(render() for _ in range(self.randint(1, 5)))
