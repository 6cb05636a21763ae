"""Monthly cohort selection and churn labelling for sellers."""
