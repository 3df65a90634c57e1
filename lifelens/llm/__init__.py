"""Training-data operators: sharding, language identification, duplicate removal, decontamination,
language-model scoring, vector search, web archives and token encoding over large document tables."""
