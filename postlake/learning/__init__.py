"""Models trained on posts and labelled texts. All predictive models are evaluated on held-out data.

``model_path`` must be a new directory, so training never overwrites a model that other jobs are using.
"""
