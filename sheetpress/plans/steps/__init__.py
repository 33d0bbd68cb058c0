"""Individual report pipeline steps, run over full tables to trace the lineage of a value on a page."""
