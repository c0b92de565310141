"""The severity model: its fit, its reported results, the choice between models, and its use in a stream."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from conftest import data_dir
from feeds import feature, feed_of

from crashflow import jobs


@pytest.fixture(scope="module")
def trained(spark):
    return jobs.train_severity_model(spark, data_dir("sf0.001"))


def test_the_model_is_trained_once_for_the_same_files(spark, trained, monkeypatch):
    monkeypatch.setattr(jobs, "train_severity_model", None)
    saved = jobs.saved_severity_model(spark, data_dir("sf0.001"))
    assert saved.labels == trained.labels and saved.accuracy == trained.accuracy
    assert jobs.severity_confusion(spark, data_dir("sf0.001")).count() == trained.confusion.count()
    with pytest.raises(TypeError):
        jobs.saved_severity_model(spark, data_dir("odd"))


VEHICLE = {
    "year": 2010, "brand": "Лада", "color": "Белый", "model": "Нива", "category": "B",
    "participants": [{"role": "Водитель", "gender": "Мужской", "violations": [], "health_status": "", "years_of_driving_experience": 5}],
}
KNOWN = {"light": "Днём", "region": "Север", "weather": ["Ясно"], "category": "Наезд", "road_conditions": [], "vehicles": [VEHICLE], "participants_count": 2}


def scorable(spark):
    from crashflow.plans import warehouse as wh

    return wh.star_values(wh.with_first_vehicle(wh.stage_accidents(feed_of(spark, [feature(1, **KNOWN)]))))
