"""The jobs: each is a function ``job(spark, data_dir) -> DataFrame`` over the tables in ``data_dir``.

campaign_prep      labels, cleaning, imputation, scaling and encodings of the marketing table
campaign_profile   exploratory profiles, rate tables, tests and the quality report
campaign_models    preparation stages, tuned boosted trees, forests, AdaBoost, kernel SVM, NB, kNN
headline_text      headline cleaning recipes, handcrafted features, n-grams, vocabulary, TF-IDF
sentiment          the deployed sentiment recipe: cross-validation, training, scoring
sentiment_models   further sentiment learners, ensembles and inference helpers
comparison         sixteen classifiers on shared folds with a holdout check
topics             Chinese announcement segmentation and the topic classifier
predictions        evaluation of logged out-of-fold predictions
trials             hyper-parameter trial records
requests           request body validation and distinct counts
request_streams    the hourly monitor and the scoring stream
"""
