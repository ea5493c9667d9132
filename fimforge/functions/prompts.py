"""Fill-in-the-middle prompt expressions.

The prompt is

    <repo_name>{repo}\\n{context}\\n#{file}\\n<｜fim▁begin｜>{prefix}<｜fim▁hole｜>{suffix}<｜fim▁end｜>

Budgets are in tokens at four characters per token. The prefix keeps its tail and the suffix
its head; retrieved context items are added in rank order, at most 15, while the whole prompt
stays strictly shorter than ``4 * T`` characters. Lengths are summed once with ``aggregate``
instead of re-rendering the prompt for every item.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fimforge.functions.text import empty_if_null

# Special tokens of the FIM template (fullwidth vertical bars U+FF5C, lower blocks U+2581).
FIM_BEGIN = "<｜fim▁begin｜>"
FIM_HOLE = "<｜fim▁hole｜>"
FIM_END = "<｜fim▁end｜>"
REPO_TAG = "<repo_name>"

DEFAULT_TOKEN_BUDGET = 50_000
CHARS_PER_TOKEN = 4
MAX_CONTEXT_ITEMS = 15
# Share of the token budget for prefix and suffix, without and with context items.
SHARES_NO_CONTEXT = (0.6, 0.4)
SHARES_WITH_CONTEXT = (0.5, 0.2)

# Code points of the fixed template text around the variable parts.
TEMPLATE_OVERHEAD = len(REPO_TAG) + 1 + 2 + 1 + len(FIM_BEGIN) + len(FIM_HOLE) + len(FIM_END)


def token_budgets(tokens: int) -> dict[str, int]:
    """Prefix and suffix budgets in tokens, rounded down, for both context cases."""
    return {
        "prefix_plain": int(SHARES_NO_CONTEXT[0] * tokens),
        "suffix_plain": int(SHARES_NO_CONTEXT[1] * tokens),
        "prefix_ctx": int(SHARES_WITH_CONTEXT[0] * tokens),
        "suffix_ctx": int(SHARES_WITH_CONTEXT[1] * tokens),
    }


def check_budget(tokens: int) -> None:
    """Refuse budgets whose prefix or suffix share rounds to zero (a zero cut keeps everything)."""
    bad = [k for k, v in token_budgets(tokens).items() if v <= 0]
    if bad:
        raise ValueError(f"token budget {tokens} gives an empty {', '.join(bad)} budget")


def has_items(context: Column) -> Column:
    return F.coalesce(F.size(context) > F.lit(0), F.lit(False))


def prefix_budget_chars(context: Column, tokens: int) -> Column:
    b = token_budgets(tokens)
    return F.when(has_items(context), F.lit(CHARS_PER_TOKEN * b["prefix_ctx"])).otherwise(
        F.lit(CHARS_PER_TOKEN * b["prefix_plain"]))


def suffix_budget_chars(context: Column, tokens: int) -> Column:
    b = token_budgets(tokens)
    return F.when(has_items(context), F.lit(CHARS_PER_TOKEN * b["suffix_ctx"])).otherwise(
        F.lit(CHARS_PER_TOKEN * b["suffix_plain"]))


def fit_prefix(prefix: Column, context: Column, tokens: int) -> Column:
    """The last ``4P`` characters of the prefix."""
    return F.right(empty_if_null(prefix), prefix_budget_chars(context, tokens))


def fit_suffix(suffix: Column, context: Column, tokens: int) -> Column:
    """The first ``4S`` characters of the suffix (a null suffix counts as '')."""
    return F.left(empty_if_null(suffix), suffix_budget_chars(context, tokens))


def _item_text(item: Column) -> Column:
    return F.concat(F.lit("#"), empty_if_null(item["filename"]), F.lit("\n"),
                    empty_if_null(item["retrieved_chunk"]))


def _item_length(item: Column) -> Column:
    return (F.lit(2) + F.length(empty_if_null(item["filename"]))
            + F.length(empty_if_null(item["retrieved_chunk"])))


def render_context(context: Column, n_items: Column | int) -> Column:
    """'#file\\nchunk' of the first ``n_items`` items (at most 15), joined by newlines."""
    n = F.lit(n_items) if isinstance(n_items, int) else n_items
    items = F.slice(F.coalesce(context, F.array().cast("array<struct<filename:string,retrieved_chunk:string>>")),
                    1, F.least(n, F.lit(MAX_CONTEXT_ITEMS)))
    return F.array_join(F.transform(items, _item_text), "\n")


def header_text(repo: Column, path: Column, ctx_text: Column) -> Column:
    return F.concat(F.lit(REPO_TAG), empty_if_null(repo), F.lit("\n"), ctx_text, F.lit("\n#"),
                    empty_if_null(path), F.lit("\n"))


def body_text(p: Column, s: Column) -> Column:
    return F.concat(F.lit(FIM_BEGIN), p, F.lit(FIM_HOLE), s, F.lit(FIM_END))


def packed_item_count(repo: Column, path: Column, p: Column, s: Column, context: Column,
                      tokens: int) -> Column:
    """Items that fit: -1 when even the bare prompt is too long, else 0..15."""
    limit = F.lit(CHARS_PER_TOKEN * tokens)
    base = (F.lit(TEMPLATE_OVERHEAD) + F.length(empty_if_null(repo)) + F.length(empty_if_null(path))
            + F.length(p) + F.length(s))
    items = F.slice(F.coalesce(context, F.array().cast("array<struct<filename:string,retrieved_chunk:string>>")),
                    1, MAX_CONTEXT_ITEMS)
    start = F.struct(F.lit(0).alias("k"), base.cast("bigint").alias("total"), F.lit(True).alias("open"))

    def step(acc: Column, item: Column) -> Column:
        grown = acc["total"] + _item_length(item) + F.when(acc["k"] > 0, F.lit(1)).otherwise(F.lit(0))
        fits = acc["open"] & (grown < limit)
        return F.struct(F.when(fits, acc["k"] + 1).otherwise(acc["k"]).alias("k"),
                        F.when(fits, grown).otherwise(acc["total"]).alias("total"),
                        fits.alias("open"))

    packed = F.aggregate(items, start, step)
    return F.when(base < limit, packed["k"]).otherwise(F.lit(-1))


def fim_prompt_columns(repo: Column, path: Column, prefix: Column, suffix: Column,
                       context: Column, tokens: int = DEFAULT_TOKEN_BUDGET) -> dict[str, Column]:
    """Prompt, its code-point length and the number of context items used."""
    p = fit_prefix(prefix, context, tokens)
    s = fit_suffix(suffix, context, tokens)
    k = packed_item_count(repo, path, p, s, context, tokens)
    prompt = F.when(k < 0, F.lit("")).otherwise(
        F.concat(header_text(repo, path, render_context(context, k)), body_text(p, s)))
    return {
        "prompt": prompt,
        "n_context_used": F.greatest(k, F.lit(0)).cast("int"),
    }


def two_part_prompt_columns(repo: Column, path: Column, prefix: Column, suffix: Column,
                            context: Column, tokens: int = DEFAULT_TOKEN_BUDGET) -> dict[str, Column]:
    """Header and FIM block separately, with all of the first 15 items and no size check."""
    p = fit_prefix(prefix, context, tokens)
    s = fit_suffix(suffix, context, tokens)
    return {
        "header": header_text(repo, path, render_context(context, MAX_CONTEXT_ITEMS)),
        "body": body_text(p, s),
    }
