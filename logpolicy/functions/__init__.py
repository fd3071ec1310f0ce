"""Column functions: strict number parsing, number printing, learner tokens, ADF text edits."""
