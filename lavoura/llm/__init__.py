"""Training-data operators: select, clean, deduplicate, mix and pack text for language models.

Modules:
    quality    document rules and host verdicts
    ngrams     near-duplicate classes by n-gram Jaccard similarity
    surrogates replacement of personal data by consistent stand-ins
    mixing     sources mixed to target weights by exact word budgets
    packing    token sequences filled to a fixed length with little padding
    chat       conversations rendered into budgeted training windows with loss masks
    toxicity   toxic spans and document scores from a conditional random field
    repeats    removal of long byte strings that earlier documents already hold
    passages   removal of word passages that stand earlier in the corpus
    collocations  phrases whose words occur together far more often than by chance
    variants   spelling variants: rare words one letter away from a frequent one
    vectors    exact nearest vectors by inner product
    warc       web archives with revisits, segments and chunked payloads
"""
