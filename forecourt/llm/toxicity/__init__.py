"""A toxicity classifier trained by weak supervision (Ratner et al., "Data programming", 2016).

Lexicon and regex labelling functions (LFs) vote on each text (``voters``). A generative label model
estimates their accuracies and dependencies from the votes on the whole corpus (``label_model``).
Its posterior labels then train a linear classifier (``classifier``). Hand labels are optional:
they add lexicons in the corpus's own languages (``lexicon``) and partly supervise the label model.
"""
