SELECT * FROM labelled_sizes
