SELECT {{nan_as_null}} FROM survey_responses
