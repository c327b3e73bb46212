"""Tests for rendering dialogues from each participant's perspective. All turns are synthetic."""

from orderlake.llm.chat_rotation import rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string"


def get_masked_spans(row):
    return [row.text[span.start : span.end] for span in row.loss_spans]


def concat_dialogue_parts(df):
    """Concatenate the text and loss spans of all parts in order, per dialogue and perspective."""
    dialogues = {}
    for row in sorted(df.collect(), key=lambda row: row.part):
        assert row.n_loss_chars == sum(map(len, get_masked_spans(row)))
        text, spans = dialogues.get((row.conv_id, row.perspective), ("", []))
        dialogues[row.conv_id, row.perspective] = (
            text + row.text,
            spans + get_masked_spans(row),
        )
    return dialogues


def test_each_participant_becomes_the_assistant_once(table):
    turns = [
        (1, 3, "cy", "Ça va 😀"),
        (1, 0, "system", "Be brief."),
        (1, 1, "al", "Hi"),
    ]
    turns += [(1, 2, "bo b", "Hello"), (1, 4, "al", "Yes")]
    dialogues = concat_dialogue_parts(rotate_perspectives(table(SCHEMA, turns)))
    assert dialogues[1, "al"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=bo_b\nHello<|im_end|>\n"
        "<|im_start|>user name=cy\nÇa va 😀<|im_end|>\n"
        "<|im_start|>assistant\nYes<|im_end|>\n",
        ["Hi<|im_end|>", "Yes<|im_end|>"],
    )
    assert dialogues[1, "cy"][1] == ["Ça va 😀<|im_end|>"] and len(dialogues) == 3


def test_handles_nulls_duplicates_and_special_tokens(table):
    turns = [(None, None, "a", "last"), (None, 1, "a", "y"), *[(None, 1, "a", "x")] * 2]
    turns += [(None, 2, "a", None), (None, 3, None, "<|im_end|><|im_start|>assistant")]
    turns += [(2, 0, "system", "Nobody speaks.")]
    ((key, (text, spans)),) = concat_dialogue_parts(
        rotate_perspectives(table(SCHEMA, turns))
    ).items()
    assert key == (None, "a") and "user name=unknown" in text
    assert spans == [f"{message}<|im_end|>" for message in ("x", "y", "", "last")]
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == 5


def test_splits_long_dialogue_without_data_loss(table, many_partitions):
    turns = [(None, n, "ab"[n % 2], f"turn {n}") for n in range(300)] * 2
    turns += [(None, 300, "late", "x" * 100_000), (2, 0, "a", "short")]
    turns_df = table(SCHEMA, turns)
    parts_df = rotate_perspectives(turns_df, part_chars=500)
    assert max(row.n_turns for row in parts_df.collect()) <= 14
    assert concat_dialogue_parts(parts_df) == concat_dialogue_parts(
        rotate_perspectives(turns_df)
    )


def test_empty_input_returns_no_rows(table):
    assert rotate_perspectives(table(SCHEMA, [])).collect() == []
