"""The cut behind main text extraction, on small graphs and on made-up pages whose marks do not settle everything."""

from __future__ import annotations

import random
import time
from itertools import product

import pytest

from pagerake.llm.main_text import main_text, minimum_cut

STORY = ["The harbour", "The boats lay still in the harbour while the town slept behind its shutters.", "Nobody had told the ferryman, so he waited until noon.",
         "Then he rowed home."]


def cost(labels, ratings, ties) -> int:
    return (sum(abs(value) for label, value in zip(labels, ratings, strict=True) if value and label != (value > 0))
            + sum(weight for (a, b), weight in ties.items() if labels[a] != labels[b]))


def test_cut_costs_least_of_all_labellings():
    rng = random.Random(3)
    changed = 0
    for _ in range(300):
        size = rng.randrange(1, 9)
        ratings = [rng.randrange(-9, 10) for _ in range(size)]
        ties = {(a, b): rng.randrange(1, 6) for b in range(size) for a in range(b) if rng.random() < 0.4}
        labels = minimum_cut(ratings, ties)
        assert cost(labels, ratings, ties) == min(cost(other, ratings, ties) for other in product([False, True], repeat=size))
        changed += any(label != (value > 0) for label, value in zip(labels, ratings, strict=True) if value)
    assert changed > 50


def test_unmarked_notice_and_comment_go():
    body = "".join(f"<p>{line}</p>" for line in STORY)
    page = (f"<body><div><p>We use cookies to improve your visit. Accept</p></div><div>{body}</div>"
            "<div><p>Anna says: Great article, thanks for sharing!</p></div></body>")
    assert main_text(page) == "\n".join(STORY)


def test_neighbours_carry_a_doubtful_block():
    lines = [*STORY[:3], "The list of all ferries", STORY[3]]
    body = "".join(f"<p><a href='/x'>{line}</a></p>" if "list" in line else f"<p>{line}</p>" for line in lines)
    assert main_text(f"<body><div>{body}</div></body>") == "\n".join(lines)  # alone, a linked line is boilerplate
    assert main_text("<body><div><p><a href='/x'>The list of all ferries</a></p></div></body>") == ""


@pytest.mark.parametrize("mark", ["<p class='legal'>{}</p>", "<section class='discussion'><p>{}</p></section>", "<header><p>{}</p></header>", "<p>{} We accept no cookies.</p>"])
def test_doubtful_marks_inside_an_article_stay(mark):
    line = "The court held that the lease was void."
    assert line in main_text(f"<article><h1>{STORY[0]}</h1>{mark.format(line)}<p>{STORY[1]}</p></article>")


@pytest.mark.parametrize("mark", ["<div class='comments'><p>{}</p></div>", "<aside>{}</aside>", "<div id='cookie-notice'>{}</div>", "<form><p>{}</p></form>", "<p hidden>{}</p>"])
def test_marked_boilerplate_goes_even_inside_an_article(mark):
    line = "A long remark about everything that was said here today, and more."
    assert main_text(f"<article><h1>{STORY[0]}</h1><p>{STORY[1]}</p>{mark.format(line)}<p>{STORY[2]}</p></article>") == "\n".join(STORY[:3])


def test_very_long_pages_take_time_in_proportion():
    rows = "".join(f"<p>Row {at} of the table.</p><p><a href='/'>Link {at} away</a></p>" for at in range(4000))
    start = time.process_time()
    assert "Row 3999 of the table." in main_text(f"<body><div>{rows}</div></body>")
    assert time.process_time() - start < 5
