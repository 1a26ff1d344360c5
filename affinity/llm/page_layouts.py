"""Generate training examples for the block labeller without manual annotation.

Crawled pages are unlabelled, so labels come from two sources: weak labels from pages that mark up their article,
and synthetic pages, filled with words from the crawl, whose article is known by construction. Synthetic pages often
omit semantic tags and class names, which teaches the labeller to rely on a block's structure and context instead.
"""

from collections.abc import Sequence
from html import escape
from random import Random

from affinity.llm.html_blocks import ROLE_BITS, ROLE_WORDS, Block, parse_blocks

Example = tuple[list[Block], list[bool]]

_ARTICLE = ROLE_BITS["article"]
_HEADER = ROLE_BITS["header"]
_ANY_ROLE = sum(ROLE_BITS.values())
_ROLE_TAGS = frozenset("article main nav header footer aside dialog form".split())
# Unicode private use character prefixed to each article block's text during page generation.
_CONTENT_MARKER = "\ue000"

# Typical boilerplate phrases for each role.
_PHRASES = {
    "menu": [
        "Home",
        "News",
        "About us",
        "Contact",
        "Sign in",
        "Next page",
        "Skip to content",
    ],
    "header": [
        "Welcome to our site",
        "Independent news since 1998",
        "Log in or register",
    ],
    "footer": [
        "© 2020 All rights reserved.",
        "Privacy policy",
        "Terms of use",
        "Back to top",
    ],
    "sidebar": [
        "Related articles",
        "Most read",
        "Share this story",
        "Follow us",
        "You may also like",
    ],
    "notice": [
        "We use cookies to improve your experience. By continuing you accept our policy.",
        "Accept all",
    ],
    "advert": [
        "Advertisement",
        "Sponsored",
        "Buy now and save 50% on your first order!",
    ],
    "form": ["Subscribe to our newsletter", "Your email address", "Search", "Submit"],
    "comments": [
        "Comments",
        "Leave a reply",
        "Reply",
        "Great post, thanks for sharing!",
        "Posted 2 days ago",
    ],
}


def labelled_by_landmarks(blocks: list[Block]) -> Example | None:
    """Label blocks as content if their only role, ignoring header, is article. Return None if no block qualifies."""
    labels = [block.path & _ANY_ROLE & ~_HEADER == _ARTICLE for block in blocks]
    return (blocks, labels) if any(labels) else None


def generate_synthetic_page(words: Sequence[str], rng: Random) -> Example:
    """Generate a labelled example from a random page layout filled with spans of ``words``."""
    blocks = parse_blocks(_PageGenerator(words or ["text"], rng).page())
    clean_blocks = [
        block._replace(text=block.text.removeprefix(_CONTENT_MARKER))
        for block in blocks
    ]
    return clean_blocks, [block.text.startswith(_CONTENT_MARKER) for block in blocks]


class _PageGenerator:
    def __init__(self, words: Sequence[str], rng: Random):
        self._words, self._random = words, rng
        self._named_share = rng.choice([1.0, 1.0, 1.0, 0.7, 0.0])
        self._uses_tables = self._chance(0.3)

    def page(self) -> str:
        sections = [
            self._parts(0.3, "sidebar"),
            self._article(),
            self._parts(0.4, "comments", "sidebar", "form"),
        ]
        middle = "".join(sections)
        if self._chance(0.4):
            # Wrapper elements are often named after any of their children, as in "content-with-sidebar".
            middle = self._named(
                self._random.choice(
                    ["article", "article", "article", "sidebar", "form"]
                ),
                middle,
            )
        top = self._parts(0.6, "header", "menu") + self._parts(
            0.3, "notice", "advert", "menu", "form"
        )
        bottom = (
            self._parts(0.2, "advert", "menu")
            + self._parts(0.8, "footer")
            + self._parts(0.2, "notice")
        )
        page = (
            self._article()
            if self._chance(0.08)
            else self._nested(top + middle + bottom)
        )
        return self._random.choice(["<html><body>"] * 4 + ["<body>", ""]) + page

    def _article(self) -> str:
        title = (
            self._wanted(self._random.choice(["h1", "h1", "h1", "h2"]), 1, 12)
            if self._chance(0.85)
            else ""
        )
        if title and self._named_share == 1 and self._chance(0.2):
            title = self._random.choice(
                [f"<header>{title}</header>", f'<div class="post-header">{title}</div>']
            )
        tag = "p" if self._chance(0.85) else "div"
        n_passages = self._random.choice([0 if title else 1, 1, 2, 3, 5, 8, 14])
        body = "".join(self._passage(tag) for _ in range(n_passages))
        if self._chance(0.1):
            body = f"<section>{body}</section>"
        if self._named_share == 1:
            body += self._parts(0.12, "sidebar", "footer", "comments", "form")
        return self._named("article", title + self._nested(body))

    def _passage(self, tag: str) -> str:
        kind = self._random.randrange(16)
        if kind == 0:
            return self._wanted(
                self._random.choice(["h2", "h3", "h4"]), 1, 8
            ) + self._wanted(tag, 10, 90)
        if kind == 1:
            outer, inner = self._random.choice(
                [("ul", "li"), ("ol", "li"), ("dl", "dd"), ("blockquote", "p")]
            )
            return f"<{outer}>{''.join(self._wanted(inner, 2, 25) for _ in self._times(1, 4))}</{outer}>"
        if kind == 2:
            cells = "".join(
                self._wanted(self._random.choice(["td", "th"]), 1, 6)
                for _ in self._times(2, 4)
            )
            return self._random.choice(
                [f"<table><tr>{cells}</table>", self._wanted("pre", 3, 40)]
            )
        if kind == 3:
            caption = f"<figure>{self._wanted('figcaption', 3, 15)}</figure>"
            return self._random.choice([caption, self._wanted("blockquote", 5, 40)])
        if kind == 4 and self._named_share == 1:
            return self._part(
                self._random.choice(
                    ["advert", "advert", "sidebar", "notice", "form", "menu"]
                )
            )
        return self._wanted(tag, 1, 10) if kind < 8 else self._wanted(tag, 10, 120)

    def _wanted(self, tag: str, min_words: int, max_words: int) -> str:
        link = (
            f" {self._link(self._text(1, 4))}"
            if max_words > 20 and self._chance(0.2)
            else ""
        )
        return (
            f"<{tag}>{_CONTENT_MARKER}{self._text(min_words, max_words)}{link}</{tag}>"
        )

    def _parts(self, probability: float, *roles: str) -> str:
        return "".join(
            self._part(role)
            for role in self._random.sample(roles, len(roles))
            if self._chance(probability)
        )

    def _part(self, role: str) -> str:
        def line(tags: str, max_words: int) -> str:
            tag = self._random.choice(tags.split())
            return f"<{tag}>{self._wording(role, max_words)}</{tag}>"

        def links(max_words: int) -> str:
            items = [
                self._link(self._wording(role, max_words)) for _ in self._times(1, 6)
            ]
            return (
                f"<ul><li>{'<li>'.join(items)}</ul>"
                if self._chance(0.6)
                else f"<div>{' | '.join(items)}</div>"
            )

        def comment() -> str:
            tag = self._random.choice(["div", "div", "li", "article"])
            return f"<{tag}>{line('div h4 b', 4) if self._chance(0.6) else ''}{line('p p div', 70)}</{tag}>"

        # Without semantic markup, long boilerplate paragraphs are indistinguishable from article paragraphs.
        max_prose_words = 70 if self._named_share == 1 else 20
        builders = {
            "menu": [lambda: links(3)],
            "header": [
                lambda: line("h1 div a", 5),
                lambda: line("p span", 15),
                lambda: links(2),
            ],
            "footer": [
                lambda: links(3),
                lambda: line("p div span small address", max_prose_words),
            ],
            "sidebar": [
                lambda: line("h2 h3 h4", 4),
                lambda: links(10),
                lambda: line("p div span", max_prose_words),
            ],
            "notice": [
                lambda: line("p div span", max_prose_words),
                lambda: line("button a", 2),
            ],
            "advert": [lambda: line("p div span a", max_prose_words)],
            "form": [
                lambda: line("h3 p", 20),
                lambda: line("label", 4),
                lambda: line("button", 2),
            ],
            "comments": [lambda: line("h2 h3", 3), comment, comment, comment],
        }[role]
        selected_builders = [
            build for build in builders if self._chance(0.7)
        ] or builders[-1:]
        return self._named(
            role, self._nested("".join(build() for build in selected_builders))
        )

    def _named(self, role: str, content: str) -> str:
        """Wrap ``content`` in an element that, with probability ``_named_share``, marks its role by tag or class."""
        if not self._chance(self._named_share):
            return (
                f"<table><tr><td>{content}</table>"
                if self._uses_tables
                else f"<div>{content}</div>"
            )
        names = ROLE_WORDS[role].split()
        if (tags := [name for name in names if name in _ROLE_TAGS]) and self._chance(
            0.6
        ):
            tag = self._random.choice(tags)
            return f"<{tag}>{content}</{tag}>"
        tag = self._random.choice(["div", "div", "section"])
        suffix = "-content" if self._chance(0.15) else ""
        return f'<{tag} class="{self._random.choice(names)}{suffix}">{content}</{tag}>'

    def _nested(self, content: str) -> str:
        return f"<div>{self._nested(content)}</div>" if self._chance(0.25) else content

    def _wording(self, role: str, max_words: int) -> str:
        return (
            self._random.choice(_PHRASES[role])
            if self._chance(0.3)
            else self._text(1, max_words)
        )

    def _text(self, min_len: int, max_len: int) -> str:
        start = self._random.randrange(len(self._words))
        return escape(
            " ".join(
                self._words[(start + n) % len(self._words)]
                for n in self._times(min_len, max_len)
            )
        )

    def _link(self, text: str) -> str:
        return f"<a>{text}</a>"

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
