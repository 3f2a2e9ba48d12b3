${churn_labels}
