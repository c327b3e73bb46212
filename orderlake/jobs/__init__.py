"""The three stages of a store refresh and the orchestration that runs them safely in sequence."""
