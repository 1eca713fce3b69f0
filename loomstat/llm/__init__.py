"""Preparing text corpora for language-model training: archives, cleaning, de-duplication,
mixing, packing and token files.  Nothing else in the package depends on this part."""
