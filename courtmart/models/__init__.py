"""Rating, prediction and clustering models trained on shots and plays."""
