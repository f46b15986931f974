"""Record embedding and pair classification models, with support for saving and loading."""
