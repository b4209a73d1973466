"""Synthetic pages with known main text, for training when no annotated pages are available.

Each page embeds an article in a random layout that uses semantic tags, descriptive class names or
neither, with menus, ads, notices, forms and comments around and inside the article.
"""

import string
from random import Random

from starhouse.llm.html.dom import CUE_TOKENS

_CLUTTER_NAMES = CUE_TOKENS["clutter"].split()
_NEUTRAL_NAMES = ("", "", "row", "col", "box", "wrap", "inner", "c1")
_PARAGRAPH_STYLES = (
    *["<p>{}</p>"] * 6,
    *("<div><p>{}</p></div>", "<div><div><p>{}</p></div></div>", "{}<br><br>"),
)


def generate_synthetic_pages(count: int, seed: int) -> list[tuple[str, str]]:
    """Generate ``count`` (HTML, main text) pairs. The text has one block per line."""
    rng = Random(seed)
    return [_SyntheticPageBuilder(rng).page() for _ in range(count)]


class _SyntheticPageBuilder:
    """Builder for one page. Regions get semantic tags or descriptive classes only if ``_named``."""

    def __init__(self, rng: Random):
        self._rng, self._blocks = rng, []
        self._named = rng.random() < 0.85
        self._semantic = rng.random() < 0.6
        self._longest = rng.choice(
            [3, 12, 40, 120, 120, 400] if self._named else [60, 150]
        )
        self._style = rng.choice(_PARAGRAPH_STYLES)
        letters = string.ascii_lowercase
        self._words = [
            "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(80)
        ]
        self._words += [
            f"{word}{rng.choice('.,')}" for word in self._words[: rng.randint(0, 20)]
        ]

    def page(self) -> tuple[str, str]:
        column = [self._article()]
        column[:0] = self._some(0.2, self._menu, self._notice)
        column += self._some(0.3, self._menu, self._notice, self._comments, self._form)
        middle = [self._maybe_in(0.5, "main", "content", "".join(column))]
        for sidebar in self._some(0.3, self._sidebar, self._sidebar):
            middle.insert(self._rng.choice([0, len(middle)]), sidebar)
        top = self._some(0.5, self._notice, self._header, self._menu, self._notice)
        bottom = self._some(0.2, self._comments, self._notice) + self._some(
            0.6, self._footer
        )
        columns = self._maybe_in(0.15, "div", "with-sidebar", "".join(middle))
        body = "".join([*top, columns, *bottom])
        for _ in range(self._rng.choice([0, 0, 1, 1, 3])):
            body = self._plain(body)
        if self._chance(0.1):
            body = f"<form>{body}</form>"
        return f"<html><body>{body}</body></html>", "\n".join(self._blocks)

    def _article(self) -> str:
        title = ""
        if self._chance(0.88):
            title = self._main(self._rng.choice(["h1"] * 7 + ["h2"]), 12)
            title = self._maybe_in(0.15, "header", "entry-header", title)
        parts = [self._main("p", self._longest)]
        for _ in range(
            self._rng.choice([0, 0, 1, 2, 4, 6, 10, 25]) + 2 * (not self._named)
        ):
            parts.append(self._passage())
            if self._named:
                parts += self._some(
                    0.03, self._notice, self._notice, self._menu, self._sidebar
                )
        body = self._maybe_in(0.3, "section", "entry-content", "".join(parts))
        factories = self._menu, self._footer, self._comments, self._form
        boilerplate = self._some(0.12 * self._named, *factories)
        if self._named and self._chance(0.25):
            unmarked = title + "".join(parts)
            return self._rng.choice([unmarked, self._plain(unmarked)])
        if self._chance(0.1):
            return title + self._region(
                "article", "post", "".join([body, *boilerplate])
            )
        article = self._region("article", "post", "".join([title, body, *boilerplate]))
        # Content after an explicitly marked article is not main text, regardless of its cues.
        return "".join([article, *self._some(0.15 * self._named, self._unmarked_prose)])

    def _unmarked_prose(self) -> str:
        count = self._rng.randint(1, 4)
        return self._plain(
            "".join(self._plain(self._paragraph()) for _ in range(count))
        )

    def _passage(self) -> str:
        draw = self._rng.random()
        count = self._rng.randint(1, 4)
        if draw < 0.06:
            return f"<ul>{''.join(self._main('li', 14) for _ in range(count))}</ul>"
        if draw < 0.09:
            rows = (
                f"<tr>{self._main('td', 3)}{self._main('td', 6)}</tr>"
                for _ in range(count)
            )
            return f"<table>{''.join(rows)}</table>"
        if draw < 0.15:
            inner = "".join(self._passage() for _ in range(count))
            return self._rng.choice(
                [self._plain(inner), f"<blockquote>{inner}</blockquote>"]
            )
        if draw < 0.24:
            return self._main("h2", 8)
        return self._main("div" if draw < 0.3 else "p", self._longest)

    def _main(self, tag: str, max_words: int) -> str:
        words = self._text(max_words).split()
        words[0] = f"{words[0].title()}{len(self._blocks)}"
        self._blocks.append(" ".join(words))
        if self._chance(0.2):
            start = self._rng.randrange(len(words))
            words[start : start + 3] = [
                f'<a href="/">{" ".join(words[start : start + 3])}</a>'
            ]
        return (self._style if tag == "p" else f"<{tag}>{{}}</{tag}>").format(
            " ".join(words)
        )

    def _menu(self) -> str:
        max_words = self._rng.choice([1, 2, 8])
        links = [
            f'<a href="/">{self._text(max_words)}</a>'
            for _ in range(self._rng.randint(1, 7))
        ]
        link_list = f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        return self._region(
            "nav", "menu", link_list if self._chance(0.7) else " | ".join(links)
        )

    def _notice(self) -> str:
        text = self._text(self._rng.choice([6, 20, 60]) if self._named else 10)
        inner = self._rng.choice(
            [text, text, f"<p>{text}</p>", f'{text} <a href="/">more</a>']
        )
        tag = (
            "span"
            if self._named and "<p>" not in inner and self._chance(0.1)
            else "div"
        )
        css_class = self._rng.choice(_CLUTTER_NAMES if self._named else _NEUTRAL_NAMES)
        return f'<{tag} class="{css_class}">{inner}</{tag}>'

    def _header(self) -> str:
        tag = self._rng.choice(["h1", "div", "p", "a"])
        parts = [
            f"<{tag}>{self._text(4)}</{tag}>",
            *self._some(0.4, self._paragraph, self._menu),
        ]
        return self._outside("header", "site-header", "".join(parts))

    def _footer(self) -> str:
        text = self._rng.choice(
            [self._text(40 if self._named else 10), self._paragraph()]
        )
        return self._region(
            "footer", "footer", "".join([*self._some(0.3, self._menu), text])
        )

    def _sidebar(self) -> str:
        parts = self._some(0.5, self._paragraph, self._menu, self._notice, self._teaser)
        return self._region(
            "aside", "sidebar", f"<h3>{self._text(3)}</h3>{''.join(parts)}"
        )

    def _teaser(self) -> str:
        heading = f'<h3><a href="/">{self._text(8)}</a></h3>'
        return self._region("article", "post", heading + self._paragraph())

    def _comments(self) -> str:
        if not self._named:
            return ""
        tag = self._rng.choice(["div", "li", "article"])
        css_class = self._rng.choice(["comment", ""])
        p_class = self._rng.choice(["", "", "content"])
        comments = [
            f'<{tag} class="{css_class}">{"".join(self._some(0.5, lambda: f"<b>{self._text(2)}</b>"))}'
            f'<p class="{p_class}">{self._text(self._rng.choice([20, 150]))}</p></{tag}>'
            for _ in range(self._rng.randint(0, 5))
        ]
        comments = comments or [f"<p>{self._text(150)}</p>" for _ in range(3)]
        heading = f"<h2>{self._text(3)}</h2>" * self._chance(0.6)
        return f'<section id="comments">{heading}{"".join(comments)}</section>'

    def _form(self) -> str:
        parts = self._some(0.6, self._paragraph, lambda: self._text(6))
        return f"<form>{''.join(parts)}<label>{self._text(2)}</label><input></form>"

    def _paragraph(self) -> str:
        return f"<p>{self._text(50 if self._named else 14)}</p>"

    def _outside(self, tag: str, css_class: str, inner: str) -> str:
        """Render a region that sometimes has no cue, to simulate unrecognized class names."""
        return (
            self._plain(inner)
            if self._chance(0.25)
            else self._region(tag, css_class, inner)
        )

    def _region(self, tag: str, css_class: str, inner: str) -> str:
        if not self._named:
            return self._plain(inner)
        if self._semantic and tag != "div":
            return f"<{tag}>{inner}</{tag}>"
        return f'<div class="{css_class}">{inner}</div>'

    def _maybe_in(
        self, probability: float, tag: str, css_class: str, inner: str
    ) -> str:
        return (
            self._region(tag, css_class, inner) if self._chance(probability) else inner
        )

    def _plain(self, inner: str) -> str:
        return f'<div class="{self._rng.choice(_NEUTRAL_NAMES)}">{inner}</div>'

    def _text(self, max_words: int) -> str:
        return " ".join(
            self._rng.choices(self._words, k=self._rng.randint(1, max_words))
        )

    def _some(self, probability: float, *factories) -> list[str]:
        return [factory() for factory in factories if self._chance(probability)]

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
