"""Models trained on labelled edits and labelled id pairs."""
